SELECT (3 - bit_count(grouping(region__c, leadersegment__c, subsegment__c)))::INTEGER AS detail_level,
    region__c AS region, leadersegment__c AS leader_segment, subsegment__c AS sub_segment, count(*) AS lead_count,
    count(*) FILTER (isconverted) AS converted_count, count(DISTINCT ownerid) AS owner_count
FROM latest_lead WHERE isdeleted IS NOT TRUE GROUP BY ROLLUP (region__c, leadersegment__c, subsegment__c)
