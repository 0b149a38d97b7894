-- The latest contacts before May ('old') and in all ('new'), each with the least label that a chain of
-- shared emails and phones reaches.
WITH RECURSIVE records AS (
    SELECT * FROM contact_landed, (VALUES ('old'), ('new')) AS states (state)
    WHERE id IS NOT NULL AND (state = 'new' OR load_datetime < '2024-05-01')
    QUALIFY row_number() OVER (
        PARTITION BY state, label ORDER BY sfk_record_update_dt DESC, load_datetime DESC, row_seq DESC
    ) = 1
), details AS (
    SELECT state, label, 'email ' || email_key AS detail FROM records WHERE email_key <> 'noemail@none.example'
    UNION ALL
    SELECT state, label, regexp_replace(phone, '[^0-9]', '', 'g') AS digits FROM records WHERE length(digits) >= 7
), spokes AS (
    SELECT state, label AS a, min(label) OVER (PARTITION BY state, detail) AS b FROM details
), links AS (
    SELECT state, a, b FROM spokes UNION SELECT state, b, a FROM spokes
), reached (state, label, origin) AS (
    SELECT state, label, label FROM records
    UNION
    SELECT state, b, origin FROM reached JOIN links USING (state) WHERE a = label AND origin < b
)
SELECT * FROM records JOIN (SELECT state, label, min(origin) AS entity_id FROM reached GROUP BY ALL) USING (state, label)
