SELECT a.id AS account_id, a.name AS account_name, count(*) AS converted_leads, max(converteddate) AS last_converted,
    'b1' AS reporting_created_batch_id, TIMESTAMP '2024-07-01' AS reporting_created_date_time,
    'b1' AS reporting_updated_batch_id, TIMESTAMP '2024-07-01' AS reporting_updated_date_time,
    1 AS reporting_record_version, 'insert' AS change_type
FROM latest_lead JOIN latest_account AS a ON a.id = convertedaccountid WHERE isconverted GROUP BY a.id, a.name
