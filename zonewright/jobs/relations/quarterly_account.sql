-- The latest rows that the first quarter's load (run 1) and the second's (run 2) see.
SELECT * FROM account_landing, (VALUES (1), (2)) AS runs (run)
WHERE id IS NOT NULL AND (run = 2 OR load_datetime < '2024-04-01')
QUALIFY row_number() OVER (
    PARTITION BY run, id ORDER BY sfk_record_update_dt DESC, load_datetime DESC, row_seq DESC
) = 1
