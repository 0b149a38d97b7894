WITH votes AS (
    SELECT email_key, sfk_record_update_dt, nullif(trim(phone, ' '), '') AS number,
        nullif(upper(trim(country, ' ')), '') AS land, count(land) OVER (PARTITION BY email_key, land) AS land_votes
    FROM latest_contact WHERE email_key IS NOT NULL
)
SELECT email_key, count(*) AS record_count, any_value(number ORDER BY sfk_record_update_dt DESC, number DESC) AS phone,
    max(sfk_record_update_dt) FILTER (number IS NOT NULL) AS phone_updated_at,
    any_value(land ORDER BY land_votes DESC, land) AS country, max(land_votes) AS country_votes
FROM votes GROUP BY email_key
