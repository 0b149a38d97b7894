WITH offers AS (
    SELECT *, unnest(['lastname', 'company', 'phone']) AS attribute, unnest([lastname, company, phone]) AS value,
        unnest([
            list_position(['sfdc', 'legacy', 'marketing'], system),
            list_position(['legacy', 'sfdc'], system),
            list_position(['marketing', 'sfdc', 'legacy'], system)
        ]) AS tier
    FROM latest_contact WHERE email_key IS NOT NULL
)
SELECT email_key, attribute, value AS surviving_value, system AS source_system_name, id AS source_system_record_id,
    count(*) OVER rivals AS candidate_count, count(DISTINCT value) OVER rivals AS distinct_values
FROM offers WHERE value IS NOT NULL AND tier IS NOT NULL
WINDOW rivals AS (PARTITION BY email_key, attribute)
QUALIFY row_number() OVER (rivals ORDER BY tier, value DESC, id) = 1
