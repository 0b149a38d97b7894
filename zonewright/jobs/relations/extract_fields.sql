-- Each line once, with its fields, which are null if the line cannot be split.
SELECT *,
    CASE WHEN regexp_full_match(body, '("([^"]|"")*"|[^",]*)(,("([^"]|"")*"|[^",]*))*') THEN [
        nullif(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), '')
        FOR field IN regexp_extract_all(',' || body, ',("(?:[^"]|"")*"|[^",]*)', 1)
    ] END AS fields
FROM (SELECT DISTINCT * FROM extract_lines)
