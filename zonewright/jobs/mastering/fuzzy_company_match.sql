-- Compares every two names that share any trigram.
WITH names AS (
    SELECT is_lead, trim(regexp_replace(lower(typed), '[^\pL\pN]+', ' ', 'g')) AS name, count(*) AS records
    FROM (SELECT true AS is_lead, company AS typed FROM latest_lead UNION ALL SELECT false, name FROM latest_account)
    GROUP BY ALL
), grams AS (
    SELECT is_lead, name, records, len(all_grams) AS size, unnest(all_grams) AS gram
    FROM (SELECT *, list_distinct([substr(name, place, 3) FOR place IN range(1, length(name) - 1)]) AS all_grams FROM names)
)
SELECT l.name AS lead_company, a.name AS account_name, count(*) / (l.size + a.size - count(*)) AS similarity,
    l.records AS lead_count, a.records AS account_count
FROM grams AS l JOIN grams AS a USING (gram) WHERE l.is_lead AND NOT a.is_lead
GROUP BY l.name, l.size, l.records, a.name, a.size, a.records
HAVING 10 * count(*) >= 7 * (l.size + a.size - count(*))
