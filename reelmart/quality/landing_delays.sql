-- uses: extracted_logs
SELECT feed, days_late, count(*) AS landed_rows, any_value(share_landed) AS share_landed
FROM (
    SELECT *, cume_dist() OVER (PARTITION BY feed ORDER BY days_late) AS share_landed
    FROM (
        SELECT 'log_reviews', (landed_at::DATE - log_date)::INTEGER FROM extracted_logs
        UNION ALL
        SELECT 'user_purchase', (landed_at::DATE - invoice_date::DATE)::INTEGER FROM user_purchase
    ) AS delays(feed, days_late)
    WHERE days_late IS NOT NULL
)
GROUP BY feed, days_late
