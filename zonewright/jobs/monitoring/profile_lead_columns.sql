WITH declared AS (
    SELECT column_name, column_type = 'VARCHAR' AS is_text FROM (DESCRIBE lead_landing) WHERE column_name <> 'row_seq'
)
SELECT column_name, count(row_seq) AS row_count, row_count - count(value) AS null_count,
    count(value) / nullif(row_count, 0) AS fill_rate, count(DISTINCT value) = 1 AS is_constant,
    if(is_text, count(*) FILTER (trim(value, ' ') = ''), NULL) AS blank_count,
    if(is_text, count(*) FILTER (trim(value, ' ') <> '' AND (value LIKE ' %' OR value LIKE '% ')), NULL)
        AS padded_count,
    if(is_text, max(length(value)), NULL)::INTEGER AS max_length
FROM declared LEFT JOIN (SELECT lead_cell.* FROM lead_cell JOIN lead_landing USING (row_seq)) USING (column_name)
GROUP BY column_name, is_text
