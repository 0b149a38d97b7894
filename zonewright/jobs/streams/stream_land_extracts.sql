SELECT file_name, count(*) FILTER (line_no <> 1 AND accepted) AS landed_lines,
    count(*) FILTER (line_no <> 1 AND NOT accepted) AS rejected_lines, min(arrived_at) AS first_arrived_at
FROM extract_judged GROUP BY file_name
