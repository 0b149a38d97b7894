SELECT 'lead_landing' AS table_name, id::VARCHAR AS id, sfk_record_update_dt, load_datetime, row_seq
FROM lead_landing
UNION ALL
SELECT 'legacy_lead_landing' AS table_name, id::VARCHAR AS id, sfk_record_update_dt, load_datetime, row_seq
FROM legacy_lead_landing
UNION ALL
SELECT 'prospect_landing' AS table_name, id::VARCHAR AS id, sfk_record_update_dt, load_datetime, row_seq
FROM prospect_landing
UNION ALL
SELECT 'account_landing' AS table_name, id::VARCHAR AS id, sfk_record_update_dt, load_datetime, row_seq
FROM account_landing
UNION ALL
SELECT 'activity_landing' AS table_name, id::VARCHAR AS id, sfk_record_update_dt, load_datetime, row_seq
FROM activity_landing
UNION ALL
SELECT 'user_landing' AS table_name, id::VARCHAR AS id, sfk_record_update_dt, load_datetime, row_seq
FROM user_landing
