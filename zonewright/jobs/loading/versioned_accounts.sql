SELECT id, name, account_type, ownerid, if(in_first, 2, 1) AS conformed_record_version
FROM account_delivered WHERE batch = 2
