-- uses: facts_by_member
SELECT device, os, location, fsum(amount_spent) AS amount_spent,
       sum(review_score)::BIGINT AS review_score, sum(review_count)::BIGINT AS review_count,
       count(DISTINCT log_date) AS active_days
FROM facts_by_member
GROUP BY CUBE (device, os, location)
HAVING count(*) > 0
