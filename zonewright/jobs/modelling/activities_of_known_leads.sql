SELECT a.id AS activity_id, a.activity_type, l.id AS lead_id, l.status, l.company
FROM latest_activity AS a JOIN latest_lead AS l ON a.whoid = l.id
