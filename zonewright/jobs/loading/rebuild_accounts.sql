SELECT id, name, account_type, ownerid FROM latest_account
