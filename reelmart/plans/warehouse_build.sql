-- uses: facts_by_member, seasons
SELECT log_date, season, device, location, os, amount_spent, review_score, review_count
FROM facts_by_member JOIN seasons ON month = month(log_date)
