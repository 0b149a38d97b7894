SELECT id, name, account_type, ownerid FROM account_delivered QUALIFY batch = max(batch) OVER (PARTITION BY id)
