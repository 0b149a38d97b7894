WITH records AS (
    SELECT table_name, min(batch_id) AS first_batch_id,
        first(batch_id ORDER BY sfk_record_update_dt DESC, load_datetime DESC, row_seq DESC) AS newest_batch_id
    FROM (SELECT *, if(load_datetime < TIMESTAMP '2024-06-01', 'b1', 'b2') AS batch_id FROM any_landed)
    WHERE id IS NOT NULL GROUP BY table_name, id
), loads AS (
    SELECT unnest(['b1', 'b2']) AS batch_id, entity
    FROM unnest(['lead', 'legacy_lead', 'prospect', 'account', 'activity', 'user']) AS entities(entity)
)
SELECT batch_id, entity, count(*) FILTER (first_batch_id = batch_id) AS inserted,
    count(*) FILTER (first_batch_id < batch_id AND newest_batch_id = batch_id) AS updated
FROM loads LEFT JOIN records ON table_name = entity || '_landing' GROUP BY batch_id, entity
