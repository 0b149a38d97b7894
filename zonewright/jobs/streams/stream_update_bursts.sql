WITH paused AS (
    SELECT id, lastmodifieddate,
        lastmodifieddate >= lag(lastmodifieddate) OVER (PARTITION BY id ORDER BY lastmodifieddate) + INTERVAL 6 HOURS
            AS fresh
    FROM lead_version WHERE lastmodifieddate IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (fresh) OVER (PARTITION BY id ORDER BY lastmodifieddate) AS session_no FROM paused
)
SELECT id, min(lastmodifieddate) AS session_start, max(lastmodifieddate) AS session_end, count(*) AS row_count
FROM numbered GROUP BY id, session_no HAVING count(*) >= 3
