WITH used (reference_name, table_name, id, load_datetime) AS (
    SELECT 'lead_landing.ownerid', 'user_landing', ownerid, load_datetime FROM latest_lead
    UNION ALL SELECT 'lead_landing.convertedaccountid', 'account_landing', convertedaccountid, load_datetime
    FROM latest_lead
    UNION ALL SELECT 'lead_landing.bf_leadid__c', 'legacy_lead_landing', bf_leadid__c, load_datetime FROM latest_lead
    UNION ALL SELECT 'lead_landing.masterrecordid', 'lead_landing', masterrecordid, load_datetime FROM latest_lead
    UNION ALL SELECT 'account_landing.parentid', 'account_landing', parentid, load_datetime FROM latest_account
    UNION ALL SELECT 'prospect_landing.crm_lead_id', 'lead_landing', crm_lead_id, load_datetime FROM latest_prospect
    UNION ALL SELECT 'activity_landing.whoid', 'lead_landing', whoid, load_datetime FROM latest_activity
)
SELECT reference_name, id AS missing_id, count(*) AS record_count, min(load_datetime) AS first_loaded
FROM used ANTI JOIN any_landed USING (table_name, id) WHERE id IS NOT NULL GROUP BY ALL
