WITH judged AS (
    SELECT *, coalesce(load_datetime::DATE BETWEEN '2024-05-06' AND '2024-05-19', false) AS gone FROM lead_landing
), remaining AS (
    SELECT * FROM judged WHERE NOT gone
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY sfk_record_update_dt DESC, load_datetime DESC, row_seq DESC) = 1
)
SELECT id,
    CASE WHEN now.row_seq IS NULL THEN 'removed' WHEN now.row_seq = old.row_seq THEN 'kept' ELSE 'reverted' END AS outcome,
    withdrawn_rows, old.row_seq AS old_row_seq, old.status AS old_status,
    now.row_seq, now.status, now.ownerid, now.sfk_record_update_dt AS landing_updated_date_time
FROM latest_lead AS old
LEFT JOIN remaining AS now USING (id)
JOIN (SELECT id, count(*) FILTER (gone) AS withdrawn_rows FROM judged GROUP BY id) USING (id)
