SELECT table_name, max(sfk_record_update_dt) AS high_water_mark FROM any_landed GROUP BY table_name
