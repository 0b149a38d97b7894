WITH earlier AS (
    SELECT DISTINCT ON (label) * FROM contact_landed WHERE id IS NOT NULL AND load_datetime < '2024-06-01'
    ORDER BY sfk_record_update_dt DESC, load_datetime DESC, row_seq DESC
), touched AS (
    SELECT unnest([earlier.email_key, later.email_key]) FROM latest_contact AS later LEFT JOIN earlier USING (label)
    WHERE earlier.row_seq IS DISTINCT FROM later.row_seq
)
SELECT email_key, company, record_count, if(email_key IN (FROM touched), 'b2', 'b1') AS updated_batch_id,
    if(email_key IN (FROM touched) AND email_key IN (SELECT email_key FROM earlier), 2, 1) AS record_version
FROM stream_golden_records
