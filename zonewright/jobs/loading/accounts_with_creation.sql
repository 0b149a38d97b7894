SELECT id, name, account_type, ownerid, if(in_first, 'b1', 'b2') AS conformed_created_batch_id,
    if(in_first, TIMESTAMP '2024-04-01', TIMESTAMP '2024-07-01') AS conformed_created_date_time
FROM account_delivered WHERE batch = 2
