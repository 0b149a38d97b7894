WITH names AS (
    SELECT unnest(['lead', 'legacy_lead', 'prospect', 'account', 'activity', 'user']) || '_landing' AS table_name
), placed AS (
    SELECT *, id IS NOT NULL AND row_number() OVER (
        PARTITION BY table_name, id ORDER BY sfk_record_update_dt DESC, load_datetime DESC, row_seq DESC
    ) = 1 AS staged
    FROM any_landed
)
SELECT table_name, count(row_seq) AS landed_rows, landed_rows - count(DISTINCT row_seq) AS repeated_rows,
    count(DISTINCT row_seq) FILTER (id IS NULL) AS keyless_rows,
    count(DISTINCT row_seq) FILTER (id IS NOT NULL) - count(*) FILTER (staged) AS superseded_rows,
    count(*) FILTER (staged) AS staged_rows,
    count(*) FILTER (staged AND sfk_record_update_dt IS NULL) AS undated_staged_rows,
    max(sfk_record_update_dt) FILTER (staged) AS high_water_mark
FROM names LEFT JOIN placed USING (table_name) GROUP BY table_name
