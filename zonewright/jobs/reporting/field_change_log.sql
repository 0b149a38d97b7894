SELECT id, row_seq, field_name, lag(value) OVER (PARTITION BY id, field_name ORDER BY place) AS old_value,
    value AS new_value, sfk_record_update_dt AS changed_at, lastmodifiedbyid AS changed_by
FROM lead_version UNPIVOT INCLUDE NULLS (value FOR field_name IN (status, ownerid, email, company, annualrevenue))
QUALIFY place > 1 AND old_value IS DISTINCT FROM new_value
