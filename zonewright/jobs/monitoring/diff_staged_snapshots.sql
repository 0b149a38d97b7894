WITH builds AS (
    SELECT arg_max(row_seq, place) FILTER (load_datetime < '2024-06-01') AS old_row, arg_max(row_seq, place) AS new_row
    FROM lead_version GROUP BY id
), pairs AS (
    SELECT a.column_name, old_row, a.value AS old_value, b.value AS new_value
    FROM builds JOIN lead_cell AS a ON a.row_seq = old_row
    JOIN lead_cell AS b ON b.row_seq = new_row AND b.column_name = a.column_name
)
SELECT column_name, count(old_row) FILTER (old_value IS NOT DISTINCT FROM new_value) AS unchanged,
    count(old_value) FILTER (new_value IS NULL) AS became_null,
    count(new_value) FILTER (old_value IS NULL) AS became_filled,
    count(*) FILTER (old_value <> new_value) AS value_changed
FROM (DESCRIBE lead_landing) LEFT JOIN pairs USING (column_name)
WHERE column_name NOT IN (
    'id', 'partition_year', 'partition_month', 'partition_day', 'load_datetime', 'sfk_record_create_dt',
    'sfk_record_update_dt', 'input_file_name', 'is_active', 'row_seq'
)
GROUP BY column_name
