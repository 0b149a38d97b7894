SELECT md5(source_system_name || '-' || source_system_record_id) AS firm_row_id, batch.* EXCLUDE run,
    if(stored.run = 1, 'b1', 'b2') AS sanitized_created_batch_id,
    if(stored.run = 1, TIMESTAMP '2024-04-01', TIMESTAMP '2024-07-01') AS sanitized_created_date_time,
    'b2' AS sanitized_updated_batch_id, TIMESTAMP '2024-07-01' AS sanitized_updated_date_time,
    if(stored.run = 1, 2, 1) AS sanitized_record_version, if(stored.run = 1, 'update', 'insert') AS change_type
FROM firm_seen AS batch
LEFT JOIN (SELECT * FROM firm_seen WHERE run = 1) AS stored USING (source_system_name, source_system_record_id)
LEFT JOIN (SELECT source_system_name, max(updated_at) AS mark FROM firm_seen WHERE run = 1 GROUP BY 1)
    USING (source_system_name)
WHERE batch.run = 2 AND (mark IS NULL OR batch.updated_at > mark)
