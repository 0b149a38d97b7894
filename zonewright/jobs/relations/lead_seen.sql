-- The latest leads that each two-monthly run sees, with the high-water mark that the runs before it leave.
SELECT *, (SELECT max(sfk_record_update_dt) FROM lead_version AS earlier WHERE earlier.batch < run) AS mark
FROM lead_version, (VALUES (1), (2), (3)) AS runs (run)
WHERE batch <= run
QUALIFY place = max(place) OVER (PARTITION BY id, run)
