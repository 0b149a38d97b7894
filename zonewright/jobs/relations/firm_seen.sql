-- The business rows of model all_firms in each quarterly run, before any high-water mark.
SELECT a.run, 'sfdc' AS source_system_name, a.id AS source_system_record_id, a.dunsnumber AS duns_number,
    trim(a.name, ' ') AS firm_name, own.team AS owner_team, a.sfk_record_update_dt AS updated_at
FROM quarterly_account AS a LEFT JOIN quarterly_user AS own ON own.run = a.run AND own.id = a.ownerid AND own.isactive
WHERE a.isdeleted IS NOT TRUE
UNION ALL
SELECT run, 'legacy', id, duns_number__c, trim(company, ' '), NULL, sfk_record_update_dt FROM quarterly_legacy_lead
