-- Each version of a lead once, numbered from the oldest, with the two-monthly load that delivered it.
SELECT *,
    row_number() OVER (
        PARTITION BY id ORDER BY sfk_record_update_dt NULLS FIRST, load_datetime NULLS FIRST, row_seq
    ) AS place,
    CASE WHEN load_datetime < '2024-03-01' THEN 1 WHEN load_datetime < '2024-05-01' THEN 2 ELSE 3 END AS batch
FROM (SELECT * FROM lead_landing WHERE id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY row_seq) = 1)
