WITH writes AS (
    SELECT * FROM lead_seen WHERE mark IS NULL OR sfk_record_update_dt > mark - INTERVAL 7 DAYS
    QUALIFY run = min(run) OVER (PARTITION BY row_seq)
)
SELECT id, status, ownerid, row_seq, sfk_record_update_dt AS landing_updated_date_time, 'b' || run AS updated_batch_id,
    (count(*) OVER (PARTITION BY id))::INTEGER AS record_version
FROM writes QUALIFY run = max(run) OVER (PARTITION BY id)
