WITH held AS (
    SELECT email_key, system, attribute, max(value) AS value
    FROM (SELECT * FROM latest_contact WHERE email_key IS NOT NULL)
    UNPIVOT (value FOR attribute IN (lastname, company, phone, country))
    GROUP BY ALL
), pairs AS (
    SELECT attribute, a.system AS system_a, b.system AS system_b, a.value = b.value AS exactly,
        lower(trim(a.value, ' ')) = lower(trim(b.value, ' ')) AS loosely
    FROM held AS a JOIN held AS b USING (email_key, attribute)
), grid AS (
    SELECT * FROM (VALUES ('lastname'), ('company'), ('phone'), ('country')) AS attributes (attribute),
        (VALUES ('legacy', 'marketing'), ('legacy', 'sfdc'), ('marketing', 'sfdc')) AS systems (system_a, system_b)
)
SELECT attribute, system_a, system_b, count(exactly) AS compared, count(*) FILTER (exactly) AS identical,
    count(*) FILTER (loosely AND NOT exactly) AS format_only, count(*) FILTER (NOT loosely) AS conflicting,
    conflicting / nullif(compared, 0) AS conflict_rate
FROM grid LEFT JOIN pairs USING (attribute, system_a, system_b) GROUP BY attribute, system_a, system_b
