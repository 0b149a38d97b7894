SELECT 'b' || (run + later) AS batch_id, ownerid, status, count(*) FILTER (later = 0) AS lead_count,
    lead_count - count(*) FILTER (later = 1) AS count_change
FROM lead_seen, (VALUES (0), (1)) AS offsets (later)
WHERE isdeleted IS NOT TRUE AND run + later <= 3
GROUP BY batch_id, ownerid, status
