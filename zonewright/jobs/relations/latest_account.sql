SELECT * FROM account_landing WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY sfk_record_update_dt DESC, load_datetime DESC, row_seq DESC) = 1
