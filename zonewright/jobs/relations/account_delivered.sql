-- The latest accounts within each quarter's delivery, and whether the first quarter delivered the id.
SELECT id, name, account_type, ownerid,
    if(load_datetime < '2024-04-01', 1, 2) AS batch,
    min(batch) OVER (PARTITION BY id) = 1 AS in_first
FROM account_landing WHERE id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY batch, id ORDER BY sfk_record_update_dt DESC, load_datetime DESC, row_seq DESC
) = 1
