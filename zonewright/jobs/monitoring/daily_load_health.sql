WITH days AS (
    SELECT table_name,
        unnest(generate_series(min(load_datetime)::DATE, max(load_datetime)::DATE, INTERVAL 1 DAY))::DATE AS load_day
    FROM any_landed GROUP BY table_name
), loads AS (
    SELECT table_name, load_datetime::DATE AS load_day, sfk_record_update_dt AS stamp, row_seq FROM any_landed
), daily AS (
    SELECT table_name, load_day, count(row_seq) AS row_count, list(stamp) AS stamps,
        max(max(stamp)) OVER (PARTITION BY table_name ORDER BY load_day) AS high_water_mark
    FROM days LEFT JOIN loads USING (table_name, load_day) GROUP BY table_name, load_day
), compared AS (
    SELECT *, lag(high_water_mark) OVER in_time AS mark, lag(load_day, 7) OVER in_time AS week_ago,
        avg(row_count) OVER (in_time ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS usual
    FROM daily WINDOW in_time AS (PARTITION BY table_name ORDER BY load_day)
)
SELECT table_name, load_day, row_count, high_water_mark,
    len([stamp FOR stamp IN stamps IF stamp <= mark]) AS behind_mark_rows,
    if(week_ago IS NULL, NULL, row_count / nullif(usual, 0)) AS volume_ratio
FROM compared
