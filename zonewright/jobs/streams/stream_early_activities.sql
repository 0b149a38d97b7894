SELECT lead_id, createddate, activity_id, activitydatetime,
    (epoch_us(activitydatetime) - epoch_us(createddate)) // 1000000 AS wait_seconds
FROM (SELECT DISTINCT id AS lead_id, createddate FROM lead_landing)
JOIN (
    SELECT DISTINCT id AS activity_id, whoid AS lead_id, activitydatetime FROM activity_landing
    WHERE status = 'Completed' AND id IS NOT NULL
) USING (lead_id)
WHERE activitydatetime BETWEEN createddate AND createddate + INTERVAL 24 HOURS
