WITH kept AS (
    SELECT id, field, arg_max(value, place) FILTER (trim(value, ' ') <> '') AS known,
        max(place) FILTER (trim(value, ' ') <> '') AS known_at, max(place) AS version_count
    FROM lead_version UNPIVOT INCLUDE NULLS (value FOR field IN (email, phone, company, country, annualrevenue))
    GROUP BY id, field
)
SELECT id, max(known) FILTER (field = 'email') AS email, max(known) FILTER (field = 'phone') AS phone,
    max(known) FILTER (field = 'company') AS company, max(known) FILTER (field = 'country') AS country,
    max(known) FILTER (field = 'annualrevenue') AS annualrevenue,
    (count(*) FILTER (known_at < version_count))::INTEGER AS restored_count, version_count
FROM kept GROUP BY id, version_count
