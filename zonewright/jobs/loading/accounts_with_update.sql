SELECT id, name, account_type, ownerid, 'b2' AS conformed_updated_batch_id,
    TIMESTAMP '2024-07-01' AS conformed_updated_date_time
FROM account_delivered WHERE batch = 2
