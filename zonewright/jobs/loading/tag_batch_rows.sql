WITH arrived AS (
    SELECT DISTINCT ON (id) id, status, sfk_record_update_dt FROM lead_landing
    WHERE (load_datetime < '2024-05-01') IS NOT TRUE
    ORDER BY sfk_record_update_dt DESC, load_datetime DESC, row_seq DESC
)
SELECT arrived.id, arrived.status, arrived.sfk_record_update_dt AS landing_updated_date_time,
    if(stored.id IS NULL, 'insert', 'update') AS change_type, stored.status AS stored_status
FROM arrived LEFT JOIN lead_seen AS stored ON stored.id = arrived.id AND stored.run = 2
