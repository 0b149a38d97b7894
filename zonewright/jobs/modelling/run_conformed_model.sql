-- The model as the supplied spec tables define it.
SELECT email_key,
    coalesce(max(last_name) FILTER (sfdc), max(last_name) FILTER (legacy), max(last_name) FILTER (marketing))
        AS last_name,
    coalesce(min(company) FILTER (legacy), max(company) FILTER (sfdc)) AS company,
    coalesce(max(phone) FILTER (marketing), max(phone) FILTER (sfdc), max(phone) FILTER (legacy)) AS phone,
    max(revenue_) AS annual_revenue,
    coalesce(sum(score) FILTER (marketing), max(score) FILTER (sfdc))::INTEGER AS score,
    min(landing_updated_date_time) AS oldest_updated_date_time,
    max(landing_updated_date_time) AS landing_updated_date_time,
    'b1' AS conformed_created_batch_id, TIMESTAMP '2024-07-01' AS conformed_created_date_time,
    'b1' AS conformed_updated_batch_id, TIMESTAMP '2024-07-01' AS conformed_updated_date_time,
    1 AS conformed_record_version
FROM (
    SELECT *, source_system_name = 'sfdc' AS sfdc, source_system_name = 'legacy' AS legacy,
        source_system_name = 'marketing' AS marketing
    FROM sanitized_lead_seen WHERE run = 2 AND email_key IS NOT NULL
)
WHERE NOT EXISTS (FROM badly_joined_model WHERE model_name IN ('all_leads', 'golden_contact'))
GROUP BY email_key
