SELECT id AS account_id, name AS account_name, account_type FROM upserted_accounts
