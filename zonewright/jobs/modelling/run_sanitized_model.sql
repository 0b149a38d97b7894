-- The model as the supplied spec tables define it.
SELECT * EXCLUDE run,
    'b' || min(run) OVER writes AS sanitized_created_batch_id,
    if(min(run) OVER writes = 1, TIMESTAMP '2024-04-01', TIMESTAMP '2024-07-01') AS sanitized_created_date_time,
    'b' || run AS sanitized_updated_batch_id,
    if(run = 1, TIMESTAMP '2024-04-01', TIMESTAMP '2024-07-01') AS sanitized_updated_date_time,
    (count(*) OVER writes)::INTEGER AS sanitized_record_version
FROM sanitized_lead_seen WHERE 'all_leads' NOT IN (FROM badly_joined_model)
WINDOW writes AS (PARTITION BY lead_row_id)
QUALIFY run = max(run) OVER writes
