SELECT id, name, account_type, ownerid, if(in_first, 'update', 'insert') AS change_type
FROM account_delivered WHERE batch = 2
