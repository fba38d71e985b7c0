-- uses: purchase_load_job, facts_movie_analytics
SELECT table_name, row_count, coalesce(total, 0)::BIGINT AS control_total
FROM (
    SELECT 'purchases_typed', count(*), sum(quantity) FROM purchase_load_job
    UNION ALL SELECT 'purchases_export', count(*), sum(quantity) FROM purchase_export_job
    UNION ALL SELECT 'movies_reviews', count(*), sum(positive_review) FROM flagged_reviews
    UNION ALL SELECT 'logs_reviews', count(*), count(log_date) FROM extracted_logs
    UNION ALL SELECT 'dim_date', count(*), sum(id_dim_date) FROM dim_date
    UNION ALL SELECT 'dim_devices', count(*), sum(id_dim_device) FROM dim_devices
    UNION ALL SELECT 'dim_location', count(*), sum(id_dim_location) FROM dim_location
    UNION ALL SELECT 'dim_os', count(*), sum(id_dim_os) FROM dim_os
    UNION ALL SELECT 'facts_movie_analytics', count(*), sum(review_count) FROM facts_movie_analytics
) AS measured(table_name, row_count, total)
