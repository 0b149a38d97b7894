SELECT a.id AS activity_id, whoid, activitydatetime, v.row_seq AS lead_row_seq, v.status AS lead_status,
    v.ownerid AS lead_owner, v.sfk_record_update_dt AS lead_valid_from
FROM latest_activity AS a LEFT JOIN lead_version AS v ON v.id = whoid AND v.sfk_record_update_dt <= activitydatetime
QUALIFY row_number() OVER (PARTITION BY a.id ORDER BY place DESC) = 1
