-- The model as the supplied spec tables define it.
SELECT a.id::VARCHAR AS activity_id, l.id AS lead_source_id,
    (row_number() OVER (PARTITION BY l.id ORDER BY a.activitydatetime, a.id))::INTEGER AS touch_no,
    a.activity_type, a.activitydatetime AS touched_at,
    coalesce(a.duration_seconds, 0)::DECIMAL(38, 0) AS duration_seconds,
    l.status AS lead_status, u.team, l.isconverted AS is_converted, NULL::VARCHAR AS campaign,
    'b1' AS reporting_created_batch_id, TIMESTAMP '2024-07-01' AS reporting_created_date_time,
    'b1' AS reporting_updated_batch_id, TIMESTAMP '2024-07-01' AS reporting_updated_date_time,
    1 AS reporting_record_version
FROM latest_activity AS a JOIN latest_lead AS l ON l.id = a.whoid LEFT JOIN latest_user AS u ON u.id = a.ownerid
WHERE a.status = 'Completed' AND a.activitydatetime IS NOT NULL AND l.isdeleted IS NOT TRUE
    AND 'lead_touch' NOT IN (FROM badly_joined_model)
