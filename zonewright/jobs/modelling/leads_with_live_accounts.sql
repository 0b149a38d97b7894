SELECT l.id, l.convertedaccountid, a.name AS account_name, a.account_type
FROM latest_lead AS l LEFT JOIN latest_account AS a ON a.id = l.convertedaccountid AND a.isdeleted IS NOT TRUE
