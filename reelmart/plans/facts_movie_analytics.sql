-- uses: facts_by_member, dim_date, dim_devices, dim_location, dim_os
SELECT id_dim_date, id_dim_device, id_dim_location, id_dim_os,
       amount_spent, review_score, review_count
FROM facts_by_member
JOIN dim_date USING (log_date)
JOIN dim_devices USING (device)
JOIN dim_location USING (location)
JOIN dim_os USING (os)
