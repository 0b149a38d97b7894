SELECT dnbconnectduns__c, max(numberofemployees) AS numberofemployees, max(company) AS company,
    max(sfk_record_update_dt) AS sfk_record_update_dt
FROM latest_lead GROUP BY dnbconnectduns__c
