WITH dated AS (
    SELECT *, load_datetime::DATE AS load_day,
        if(load_day BETWEEN '2024-03-01' AND '2024-03-14', 'b2', 'b1') AS batch_id
    FROM activity_landing
)
SELECT load_day, batch_id, count(*) AS row_count, count(DISTINCT id) AS id_count,
    coalesce(sum(duration_seconds), 0)::BIGINT AS total_seconds
FROM (
    SELECT * FROM dated WHERE batch_id = 'b1'
    UNION ALL SELECT DISTINCT * FROM dated WHERE batch_id = 'b2' AND id IS NOT NULL
)
GROUP BY ALL
