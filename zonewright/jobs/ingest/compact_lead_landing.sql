WITH contents AS (
    SELECT row_seq, list(value ORDER BY column_name) AS content FROM lead_cell
    WHERE column_name NOT IN (
        'lastmodifieddate', 'lastmodifiedbyid', 'systemmodstamp', 'lastactivitydate', 'partition_year',
        'partition_month', 'partition_day', 'load_datetime', 'sfk_record_create_dt', 'sfk_record_update_dt',
        'input_file_name', 'is_active'
    )
    GROUP BY row_seq
)
SELECT row_seq, id, status, sfk_record_update_dt, load_datetime
FROM lead_version JOIN contents USING (row_seq)
WINDOW in_order AS (PARTITION BY id ORDER BY place)
QUALIFY content IS DISTINCT FROM lag(content) OVER in_order OR lead(place) OVER in_order IS NULL
UNION ALL
SELECT DISTINCT row_seq, id, status, sfk_record_update_dt, load_datetime FROM lead_landing WHERE id IS NULL
