WITH stored AS (
    SELECT duns_number, max(source_system_name) AS stored_system,
        coalesce(
            max(firm_name) FILTER (source_system_name = 'sfdc'), min(firm_name) FILTER (source_system_name = 'legacy')
        ) AS stored_name
    FROM firm_seen WHERE run = 1 GROUP BY duns_number
), overlaid AS (
    SELECT *, stored_system IS NOT NULL AS known, coalesce(stored_system, source_system_name) AS system,
        coalesce(stored_name, firm_name) AS name
    FROM firm_seen LEFT JOIN stored USING (duns_number) WHERE run = 2 AND duns_number IS NOT NULL
)
SELECT duns_number, max(source_system_name) AS source_system_name,
    coalesce(max(name) FILTER (system = 'sfdc'), min(name) FILTER (system = 'legacy')) AS firm_name,
    min(updated_at) AS oldest_update,
    if(known, 'b1', 'b2') AS conformed_created_batch_id,
    if(known, TIMESTAMP '2024-04-01', TIMESTAMP '2024-07-01') AS conformed_created_date_time,
    'b2' AS conformed_updated_batch_id, TIMESTAMP '2024-07-01' AS conformed_updated_date_time,
    if(known, 2, 1) AS conformed_record_version, if(known, 'update', 'insert') AS change_type
FROM overlaid GROUP BY duns_number, known
