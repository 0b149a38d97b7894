SELECT source_system_name, lower(trim(company, ' ')) AS company_key, lower(trim(country, ' ')) AS country_key,
    min(id) AS least_record_id, max(duns) AS duns_number, min(sfk_record_update_dt) AS oldest_update,
    max(sfk_record_update_dt) AS newest_update, max(region__c) AS region
FROM (
    SELECT 'sfdc' AS source_system_name, id, company, country, dnbconnectduns__c AS duns,
        sfk_record_update_dt, region__c
    FROM latest_lead
    UNION ALL SELECT 'legacy', id, company, country, duns_number__c, sfk_record_update_dt, NULL FROM latest_legacy_lead
)
GROUP BY ALL
