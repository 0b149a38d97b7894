SELECT *, 'sfdc' AS source_system_name, 'salesforce_lead' AS source_system_primary_table_name,
    id AS source_system_primary_key, sfk_record_update_dt AS landing_updated_date_time
FROM latest_lead
