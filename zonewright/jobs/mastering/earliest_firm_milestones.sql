SELECT dnbconnectduns__c, min(id) AS id, min(createddate) AS createddate, min(converteddate) AS converteddate
FROM latest_lead GROUP BY dnbconnectduns__c
