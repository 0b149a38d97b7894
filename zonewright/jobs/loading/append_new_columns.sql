SELECT id, 'b' || batch AS batch_id, status, if(batch < 3, rating, NULL) AS rating,
    if(batch > 1, numberofemployees, NULL) AS numberofemployees, if(batch = 3, region__c, NULL) AS region__c
FROM lead_delivered QUALIFY batch = max(batch) OVER (PARTITION BY id)
