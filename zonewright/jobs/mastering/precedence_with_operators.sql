SELECT whoid,
    coalesce(
        sum(duration_seconds) FILTER (activity_type = 'Meeting'), sum(duration_seconds) FILTER (activity_type = 'Call')
    )::BIGINT AS engaged_seconds,
    coalesce(
        min(activitydatetime) FILTER (status = 'Open'),
        max(activitydatetime) FILTER (activity_type = 'Meeting'),
        max(activitydatetime) FILTER (status = 'Completed')
    ) AS anchor_time,
    coalesce(max(ownerid) FILTER (activity_type = 'Meeting'), min(ownerid) FILTER (status = 'Completed'))
        AS contact_user,
    count(*) FILTER (activity_type = 'Meeting') AS meeting_count
FROM latest_activity GROUP BY whoid
