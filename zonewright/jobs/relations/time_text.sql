-- The time that each readable legacy date stands for.
SELECT text, try_cast(left(trim(text, ' '), 26) AS TIMESTAMP) AS moment
FROM (SELECT DISTINCT unnest([createddate, mal_date__c]) AS text FROM legacy_lead_landing)
WHERE regexp_full_match(text, ' *\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,9})?)? *')
