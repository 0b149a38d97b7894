SELECT DISTINCT id, whoid, ownerid, activity_type, status, subject, activitydatetime,
    duration_seconds, sfk_record_update_dt
FROM activity_landing
