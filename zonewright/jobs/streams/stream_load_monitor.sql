SELECT date_trunc('hour', sfk_record_update_dt) AS window_start, window_start + INTERVAL 1 HOUR AS window_end,
    count(*) AS row_count, count(*) FILTER (isdeleted) AS deleted_rows,
    count(*) FILTER (load_datetime > sfk_record_update_dt + INTERVAL 24 HOURS) AS late_rows,
    floor(max(epoch_us(load_datetime) - epoch_us(sfk_record_update_dt)) / 1e6)::BIGINT AS max_lag_seconds
FROM lead_landing WHERE sfk_record_update_dt IS NOT NULL GROUP BY window_start
