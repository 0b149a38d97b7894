SELECT DISTINCT ON (id) * FROM activity_landing ORDER BY sfk_record_update_dt DESC, load_datetime DESC, row_seq DESC
