WITH stays AS (
    SELECT id, place, epoch_us(sfk_record_update_dt) AS started, lower(trim(status, ' ')) AS from_status
    FROM lead_version
    WHERE from_status <> '' AND started IS NOT NULL
    QUALIFY from_status IS DISTINCT FROM lag(from_status) OVER (PARTITION BY id ORDER BY place)
), moves AS (
    SELECT id, from_status, lead(from_status) OVER in_order AS to_status, lead(started) OVER in_order - started AS dwell
    FROM stays WINDOW in_order AS (PARTITION BY id ORDER BY place)
)
SELECT from_status, to_status, count(*) AS move_count, count(DISTINCT id) AS lead_count,
    avg(dwell) / 1e6 AS mean_dwell_seconds, max(dwell) / 1e6 AS max_dwell_seconds
FROM moves WHERE to_status IS NOT NULL GROUP BY ALL
