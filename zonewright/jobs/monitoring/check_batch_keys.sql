SELECT input_file_name, id,
    CASE WHEN id IS NULL THEN 'null_key' WHEN count(DISTINCT row_seq) = 1 THEN 'repeated_row'
        WHEN count(DISTINCT row_seq) FILTER (age = 1) > 1 THEN 'tied_versions' ELSE 'several_versions' END AS problem,
    count(*) AS row_count, count(DISTINCT row_seq) AS distinct_rows
FROM (
    SELECT *, rank() OVER (PARTITION BY input_file_name, id ORDER BY sfk_record_update_dt DESC, load_datetime DESC)
        AS age
    FROM lead_landing
)
GROUP BY input_file_name, id HAVING id IS NULL OR count(*) > 1
