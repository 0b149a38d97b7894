SELECT id, status, ownerid, sfk_record_update_dt AS landing_updated_date_time,
    'b' || min(batch) OVER writes AS conformed_created_batch_id, min(clock) OVER writes AS conformed_created_date_time,
    'b' || batch AS conformed_updated_batch_id, clock AS conformed_updated_date_time,
    (count(*) OVER writes)::INTEGER AS conformed_record_version
FROM (SELECT *, ['2024-03-01', '2024-05-01', '2024-07-01'][batch]::TIMESTAMP AS clock FROM lead_delivered)
WINDOW writes AS (PARTITION BY id)
QUALIFY batch = max(batch) OVER writes
