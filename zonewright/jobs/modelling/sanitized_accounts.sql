-- The model as the supplied spec tables define it.
SELECT md5('sfdc-' || a.id) AS account_row_id, 'sfdc' AS source_system_name, a.id AS source_system_record_id,
    a.name AS account_name, parent.name AS parent_name, a.dunsnumber AS duns_number,
    'b1' AS sanitized_created_batch_id, TIMESTAMP '2024-07-01' AS sanitized_created_date_time,
    'b1' AS sanitized_updated_batch_id, TIMESTAMP '2024-07-01' AS sanitized_updated_date_time,
    1 AS sanitized_record_version
FROM latest_account AS a LEFT JOIN latest_account AS parent ON parent.id = a.parentid
WHERE a.isdeleted IS NOT TRUE AND 'all_accounts' NOT IN (FROM badly_joined_model)
