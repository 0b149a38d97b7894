WITH RECURSIVE versions AS (
    SELECT *, CASE WHEN load_datetime < '2024-03-01' THEN 1 WHEN load_datetime < '2024-05-01' THEN 2 ELSE 3 END AS batch
    FROM (
        SELECT 'sfdc' AS system, id, dunsnumber AS duns, name, billingcountry AS country,
            sfk_record_update_dt AS updated, load_datetime, row_seq
        FROM account_landing
        UNION ALL
        SELECT 'legacy', id, duns_number__c, company, country, sfk_record_update_dt, load_datetime, row_seq
        FROM legacy_lead_landing
    ) WHERE id IS NOT NULL
), offered AS (
    SELECT *, max(updated) FILTER (batch < run) OVER (PARTITION BY system, run) AS mark
    FROM versions, (VALUES (1), (2), (3)) AS runs (run) WHERE batch <= run
    QUALIFY row_number() OVER (PARTITION BY system, id, run ORDER BY updated DESC, load_datetime DESC, row_seq DESC) = 1
), stored AS (
    SELECT *, count(*) OVER so_far AS writes
    FROM offered, (VALUES (1), (2), (3)) AS steps (step) WHERE run <= step AND (mark IS NULL OR updated > mark)
    WINDOW so_far AS (PARTITION BY system, id, step)
    QUALIFY run = max(run) OVER so_far
), golden (step, duns, system, name, country) AS (
    -- Every step has a row without a firm number, which carries the recursion on.
    SELECT 0, NULL::VARCHAR, NULL::VARCHAR, NULL::VARCHAR, NULL::VARCHAR
    UNION ALL
    SELECT step, duns, max(own_system),
        coalesce(max(name) FILTER (system = 'sfdc'), min(name) FILTER (system = 'legacy')),
        coalesce(min(country) FILTER (system = 'legacy'), max(country) FILTER (system = 'sfdc'))
    FROM (
        SELECT s.step, s.duns, s.system AS own_system, coalesce(g.system, s.system) AS system,
            coalesce(g.name, s.name) AS name, coalesce(g.country, s.country) AS country
        FROM (FROM stored UNION ALL BY NAME SELECT unnest([1, 2, 3]) AS step) AS s
        JOIN golden AS previous ON previous.duns IS NULL AND s.step = previous.step + 1
        LEFT JOIN golden AS g ON g.duns = s.duns
    ) GROUP BY step, duns
)
SELECT md5(s.system || '-' || id) AS firm_row_id, s.system AS source_system_name, id AS source_system_record_id,
    duns AS duns_number, s.name AS firm_name, g.name AS golden_name, g.country AS golden_country,
    updated AS landing_updated_date_time, 'b' || run AS loaded_batch_id, writes::INTEGER AS load_count
FROM stored AS s LEFT JOIN golden AS g USING (step, duns) WHERE step = 3
