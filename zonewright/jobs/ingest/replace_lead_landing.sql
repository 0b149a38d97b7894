SELECT partition_year, partition_month, partition_day, count(*) AS row_count, count(DISTINCT id) AS id_count,
    count(DISTINCT input_file_name) AS file_count, max(sfk_record_update_dt) AS newest_update
FROM lead_landing WHERE coalesce(length(is_active), 0) <= 1 GROUP BY ALL
