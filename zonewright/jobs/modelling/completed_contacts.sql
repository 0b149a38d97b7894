SELECT 'marketing' AS source_system_name, id AS source_system_record_id,
    concat_ws(' ', trim(firstname, ' '), trim(lastname, ' ')) AS full_name, greatest(score, 0) AS score,
    createddate AS created_at, NULL::DECIMAL(38, 0) AS revenue_
FROM latest_prospect
