SELECT l.id, old_account.name AS old_account_name, new_account.name AS new_account_name,
    old_owner.team AS old_owner_team, new_owner.team AS new_owner_team,
    old_account.id IS NULL AND new_account.id IS NOT NULL AS account_arrived_late
FROM quarterly_lead AS l
LEFT JOIN quarterly_account AS old_account ON old_account.id = l.convertedaccountid AND old_account.run = 1
LEFT JOIN latest_account AS new_account ON new_account.id = l.convertedaccountid
LEFT JOIN quarterly_user AS old_owner ON old_owner.id = l.ownerid AND old_owner.run = 1
LEFT JOIN latest_user AS new_owner ON new_owner.id = l.ownerid
WHERE l.run = 1
    AND (old_account.name IS DISTINCT FROM new_account.name OR old_owner.team IS DISTINCT FROM new_owner.team)
