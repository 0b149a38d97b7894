SELECT row_seq, id, status, sfk_record_update_dt
FROM activity_landing,
    (SELECT max(sfk_record_update_dt) AS mark FROM activity_landing WHERE load_datetime < '2024-04-01')
WHERE mark IS NULL OR sfk_record_update_dt > mark
