WITH pairs AS (
    SELECT coalesce(g.id, l.bf_leadid__c) AS legacy_id, l.id AS lead_id,
        g.id IS NOT NULL AND l.id IS NOT NULL AS paired,
        concat_ws(',',
            if(lower(trim(l.company, ' ')) IS DISTINCT FROM lower(trim(g.company, ' ')), 'company', NULL),
            if(lower(trim(l.country, ' ')) IS DISTINCT FROM lower(trim(g.country, ' ')), 'country', NULL),
            if(lower(trim(l.email, ' ')) IS DISTINCT FROM lower(trim(g.email, ' ')), 'email', NULL),
            if(lower(trim(l.lastname, ' ')) IS DISTINCT FROM lower(trim(g.lastname, ' ')), 'lastname', NULL)
        ) AS differences
    FROM (SELECT * FROM latest_lead WHERE bf_leadid__c IS NOT NULL) AS l
    FULL JOIN latest_legacy_lead AS g ON g.id = l.bf_leadid__c
)
SELECT legacy_id, lead_id,
    CASE WHEN lead_id IS NULL THEN 'not_migrated' WHEN NOT paired THEN 'unknown_legacy_id'
        WHEN differences = '' THEN 'same' ELSE 'different' END AS outcome,
    if(outcome = 'different', differences, NULL) AS differing_columns,
    count(lead_id) OVER (PARTITION BY legacy_id) AS copies
FROM pairs
