-- References join the groups that shared emails and phones have already formed.
WITH RECURSIVE records AS (
    SELECT * FROM contact_person WHERE state = 'new'
), links AS (
    SELECT unnest([here.entity_id, there.entity_id]) AS a, unnest([there.entity_id, here.entity_id]) AS b
    FROM records AS here
    JOIN records AS there ON there.label = coalesce('legacy:' || here.bf_leadid__c, 'sfdc:' || here.crm_lead_id)
), reached (entity_id, origin) AS (
    SELECT entity_id, entity_id FROM records
    UNION
    SELECT b, origin FROM reached JOIN links ON a = entity_id WHERE origin < b
)
SELECT system AS source_system_name, id AS source_system_record_id, person AS entity_id,
    count(*) OVER (PARTITION BY person) AS entity_size
FROM records JOIN (SELECT entity_id, min(origin) AS person FROM reached GROUP BY entity_id) USING (entity_id)
