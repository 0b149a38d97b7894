WITH headers AS (
    SELECT file_name, [regexp_replace(lower(coalesce(name, '')), '[^\pL\pN_]+', '_', 'g') FOR name IN fields] AS names
    FROM extract_fields WHERE line_no = 1
)
SELECT file_name, line_no,
    fields[list_position(names, 'id')] AS id,
    fields[list_position(names, 'company')] AS company,
    fields[list_position(names, 'lead_status')] AS lead_status,
    fields[list_position(names, 'revenue_')] AS revenue_,
    fields[list_position(names, 'rating')] AS rating,
    fields[list_position(names, 'sales_region')] AS sales_region
FROM extract_fields JOIN headers USING (file_name)
WHERE line_no <> 1 AND len(fields) = len(names) AND list_unique(names) = len(names)
