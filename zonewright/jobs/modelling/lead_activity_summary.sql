SELECT l.id, count(a.id) AS touch_count, coalesce(sum(duration_seconds), 0)::BIGINT AS total_seconds,
    max(activitydatetime) AS last_activity_date,
    last(activity_type ORDER BY activitydatetime, a.id) AS last_activity_type,
    min(epoch_us(activitydatetime) - epoch_us(createddate)) FILTER (activitydatetime >= createddate) // 1000000
        AS response_seconds
FROM latest_lead AS l
LEFT JOIN latest_activity AS a ON a.whoid = l.id AND a.status = 'Completed' AND activitydatetime IS NOT NULL
GROUP BY l.id
