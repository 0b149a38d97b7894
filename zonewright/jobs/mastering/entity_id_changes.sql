WITH shares AS (
    SELECT earlier.entity_id AS old_entity_id, later.entity_id AS new_entity_id, count(*) AS record_count,
        count(*) OVER (PARTITION BY old_entity_id) > 1 AS is_split,
        count(old_entity_id) OVER (PARTITION BY new_entity_id) > 1 AS is_merged
    FROM contact_person AS later
    LEFT JOIN contact_person AS earlier ON earlier.label = later.label AND earlier.state = 'old'
    WHERE later.state = 'new' GROUP BY earlier.entity_id, later.entity_id
)
SELECT old_entity_id, new_entity_id, record_count,
    CASE WHEN old_entity_id IS NULL THEN 'added' WHEN is_split AND is_merged THEN 'regrouped'
        WHEN is_split THEN 'split' WHEN is_merged THEN 'merged' ELSE 'kept' END AS change_type
FROM shares
