SELECT dnbconnectduns__c,
    coalesce(min(createddate) FILTER (status = 'Converted'), max(createddate) FILTER (rating = 'Hot')) AS anchor_date
FROM latest_lead GROUP BY dnbconnectduns__c
