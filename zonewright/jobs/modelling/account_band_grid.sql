SELECT id AS account_id, name AS account_name, size_bands.* FROM latest_account, size_bands
