WITH RECURSIVE walks (origin, here, onward, path) AS (
    SELECT id, id, masterrecordid, [id] FROM latest_lead
    UNION ALL
    SELECT origin, id, masterrecordid, list_append(path, id) FROM walks JOIN latest_lead ON id = onward
    WHERE NOT list_contains(path, id)
), ends AS (
    SELECT * FROM walks ANTI JOIN latest_lead ON id = onward
)
SELECT id, here AS surviving_id, (len(path) - 1)::INTEGER AS hops,
    CASE WHEN here IS NULL THEN 'cycle' WHEN onward IS NOT NULL THEN 'dangling'
        WHEN hops = 0 THEN 'unmerged' ELSE 'merged' END AS outcome
FROM latest_lead LEFT JOIN ends ON origin = id
