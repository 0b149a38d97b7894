WITH stored AS (
    SELECT * FROM lead_seen WHERE mark IS NULL OR sfk_record_update_dt > mark
    QUALIFY run = max(run) OVER (PARTITION BY id)
)
SELECT id, if(stored.row_seq IS NULL, 'missing', 'stale') AS problem,
    if(l.sfk_record_update_dt IS NULL, 'undated', 'not_above_mark') AS cause,
    stored.status AS stored_status, stored.sfk_record_update_dt AS stored_update,
    l.status AS latest_status, l.sfk_record_update_dt AS latest_update
FROM latest_lead AS l LEFT JOIN stored USING (id) WHERE l.row_seq IS DISTINCT FROM stored.row_seq
