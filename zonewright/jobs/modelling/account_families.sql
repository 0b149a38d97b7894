SELECT a.id, a.name, parent.name AS parent_name, grandparent.name AS grandparent_name
FROM latest_account AS a
LEFT JOIN latest_account AS parent ON parent.id = a.parentid
LEFT JOIN latest_account AS grandparent ON grandparent.id = parent.parentid
