SELECT file_name AS input_file_name, line_no,
    fields[1] AS id, fields[2] AS company, fields[3] AS status, fields[4] AS country, fields[5] AS annualrevenue,
    try_cast(fields[6] AS DECIMAL(38, 0)) AS numberofemployees,
    lower(fields[7]) = 'true' AS isconverted,
    try_cast(fields[8] AS TIMESTAMP) AS lastmodifieddate,
    arrived_at AS load_datetime,
    year(arrived_at)::DECIMAL(38, 0) AS partition_year,
    month(arrived_at)::DECIMAL(38, 0) AS partition_month,
    day(arrived_at)::DECIMAL(38, 0) AS partition_day
FROM extract_judged WHERE line_no <> 1 AND accepted
