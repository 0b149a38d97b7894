-- Every value of every distinct lead row as text.
SELECT row_seq::BIGINT AS row_seq, column_name, value
FROM (SELECT DISTINCT COLUMNS(*)::VARCHAR FROM lead_landing)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE row_seq)))
