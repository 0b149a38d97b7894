SELECT id, email, campaign, sfk_record_update_dt, load_datetime, row_seq,
    'marketing' AS source_system_name, 'marketing_prospect' AS source_system_primary_table_name,
    id AS source_system_primary_key, sfk_record_update_dt AS landing_updated_date_time
FROM prospect_landing
