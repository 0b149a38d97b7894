WITH runs AS (
    SELECT * FROM (VALUES (1), (2), (3)) AS numbers (run),
        (VALUES ('sfdc'), ('legacy'), ('marketing')) AS names (system)
), offers AS (
    SELECT run, system, id, max(sfk_record_update_dt) AS stamp FROM runs JOIN contact_landed USING (system)
    WHERE id IS NOT NULL AND (run = 3 OR load_datetime < if(run = 1, DATE '2024-03-01', DATE '2024-05-01'))
    GROUP BY ALL
), marks AS (
    SELECT run, system, max(stamp) AS mark_after, lag(mark_after) OVER (PARTITION BY system ORDER BY run) AS mark_before
    FROM runs LEFT JOIN offers USING (run, system) GROUP BY run, system
), fates AS (
    SELECT run, system, id, coalesce(mark_before IS NULL OR stamp > mark_before, false) AS loaded,
        min(run) FILTER (loaded) OVER (PARTITION BY system, id) AS first_run
    FROM offers JOIN marks USING (run, system)
)
SELECT 'b' || run AS batch_id, system AS source_system_name, mark_before, mark_after, count(id) AS offered,
    count(id) FILTER (first_run = run) AS inserted, count(id) FILTER (loaded AND first_run < run) AS updated,
    count(id) FILTER (NOT loaded) AS skipped, count(id) FILTER (first_run <= run) AS stored_rows
FROM marks LEFT JOIN fates USING (run, system) GROUP BY run, system, mark_before, mark_after
