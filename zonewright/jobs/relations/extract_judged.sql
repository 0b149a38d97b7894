SELECT *,
    coalesce(len(fields) >= 8, false)
    AND (fields[6] IS NULL OR regexp_full_match(fields[6], '[0-9]{1,38}'))
    AND (fields[7] IS NULL OR lower(fields[7]) IN ('true', 'false'))
    AND strftime(try_cast(fields[8] AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') IS NOT DISTINCT FROM fields[8] AS accepted
FROM extract_fields
