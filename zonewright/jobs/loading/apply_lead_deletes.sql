WITH insertions AS (
    SELECT id, run, isdeleted IS NOT TRUE AS live FROM lead_seen
    QUALIFY live AND NOT lag(live, 1, false) OVER (PARTITION BY id ORDER BY run)
)
SELECT id, status, ownerid, sfk_record_update_dt AS landing_updated_date_time, 'b' || max(run) AS inserted_batch_id,
    count(*)::INTEGER AS times_inserted
FROM latest_lead JOIN insertions USING (id) WHERE isdeleted IS NOT TRUE GROUP BY ALL
