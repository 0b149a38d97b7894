WITH RECURSIVE walks (account_id, ancestor_id, ancestor_name, onward, path) AS (
    SELECT id, id, name, parentid, [id] FROM latest_account
    UNION ALL
    SELECT account_id, id, name, parentid, list_append(path, id) FROM walks JOIN latest_account ON id = onward
    WHERE NOT list_contains(path, id)
)
SELECT account_id, ancestor_id, (len(path) - 1)::INTEGER AS distance, id IS NULL AS is_ultimate_parent, ancestor_name
FROM walks LEFT JOIN latest_account ON id = onward
