WITH listed AS (
    SELECT lower(trim(email, ' ')) AS address FROM lead_landing
    WHERE hasoptedoutofemail AND load_datetime < '2024-05-01' AND lower(trim(email, ' ')) NOT IN ('', 'noemail@none.example')
), people AS (
    SELECT table_name, record_id, load_datetime, lower(trim(email, ' ')) IN (FROM listed) AS hit
    FROM (
        SELECT 'lead_landing' AS table_name, id AS record_id, email, load_datetime FROM lead_landing
        UNION ALL SELECT 'legacy_lead_landing', id, email, load_datetime FROM legacy_lead_landing
        UNION ALL SELECT 'prospect_landing', id::VARCHAR, email, load_datetime FROM prospect_landing
    )
), judged AS (
    SELECT *, if(load_datetime < '2024-05-01', 'b1', 'b2') AS batch FROM people
), everything AS (
    SELECT table_name, record_id, batch, if(hit, batch, NULL) AS hit_in FROM judged
    UNION ALL
    SELECT 'activity_landing', id::VARCHAR, if(load_datetime < '2024-05-01', 'b1', 'b2') AS batch,
        if(lead_hit_in IS NULL, NULL, greatest(batch, lead_hit_in))
    FROM activity_landing
    LEFT JOIN (SELECT record_id, min(batch) AS lead_hit_in FROM judged WHERE hit AND table_name = 'lead_landing' GROUP BY 1)
        ON whoid = record_id
), erased AS (
    SELECT *, if(record_id IS NULL, hit_in, min(hit_in) OVER (PARTITION BY table_name, record_id)) AS erased_in FROM everything
)
SELECT table_name, record_id, count(*) - count(erased_in) AS stored_rows,
    count(erased_in) FILTER (batch = 'b1') AS removed_rows, count(erased_in) FILTER (batch = 'b2') AS refused_rows,
    min(erased_in) AS erased_batch_id
FROM erased GROUP BY table_name, record_id
