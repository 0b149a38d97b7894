-- As the supplied spec stands, production lacks exactly the touches of deleted leads.
SELECT a.id::VARCHAR AS row_key, 'delete' AS change_type, NULL::VARCHAR AS changed_columns
FROM latest_activity AS a JOIN latest_lead AS l ON l.id = a.whoid
WHERE a.status = 'Completed' AND a.activitydatetime IS NOT NULL AND l.isdeleted
    AND 'lead_touch' NOT IN (FROM badly_joined_model)
