-- The business rows of model all_leads in each quarterly run.
WITH stacked AS (
    SELECT run, 'sfdc' AS system, id, email, lastname, company, phone, status, annualrevenue,
        pi__score__c::INTEGER AS score, createdbyid, ownerid, sfk_record_update_dt
    FROM quarterly_lead
    UNION ALL
    SELECT run, 'legacy', id, email, lastname, company, phone, status, annualrevenue, NULL, NULL, ownerid,
        sfk_record_update_dt
    FROM quarterly_legacy_lead
    UNION ALL
    SELECT run, 'marketing', id::VARCHAR, email, lastname, company, phone, NULL, NULL, score, NULL, NULL,
        sfk_record_update_dt
    FROM quarterly_prospect WHERE opted_out IS NOT TRUE
)
SELECT s.run, md5(system || '-' || s.id) AS lead_row_id, system AS source_system_name, s.id AS source_system_record_id,
    nullif(lower(trim(s.email, ' ')), '') AS email_key, trim(lastname, ' ') AS last_name, trim(company, ' ') AS company,
    phone, status AS lead_status, try_cast(annualrevenue AS DECIMAL(38, 2))::DECIMAL(38, 0) AS revenue_, score,
    creator.team AS creator_team, own.team AS owner_team, s.sfk_record_update_dt AS landing_updated_date_time
FROM stacked AS s
LEFT JOIN quarterly_user AS creator ON creator.run = s.run AND creator.id = createdbyid AND creator.isactive
LEFT JOIN quarterly_user AS own ON own.run = s.run AND own.id = ownerid AND own.isactive
