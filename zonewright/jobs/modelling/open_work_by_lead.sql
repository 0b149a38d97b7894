SELECT l.id, l.ownerid, count(*) AS open_activities, min(activitydatetime) AS due_at
FROM latest_lead AS l JOIN latest_activity AS a ON a.whoid = l.id WHERE a.status = 'Open' GROUP BY ALL
