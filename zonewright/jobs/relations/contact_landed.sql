SELECT system, id, system || ':' || id AS label, nullif(lower(trim(email, ' ')), '') AS email_key,
    email, lastname, company, phone, country, status, ownerid, bf_leadid__c, crm_lead_id,
    hasoptedoutofemail, opted_out, sfk_record_update_dt, load_datetime, row_seq
FROM (
    SELECT 'sfdc' AS system, * FROM lead_landing
    UNION ALL BY NAME SELECT 'legacy' AS system, * FROM legacy_lead_landing
    UNION ALL BY NAME SELECT 'marketing' AS system, * REPLACE (id::VARCHAR AS id) FROM prospect_landing
)
