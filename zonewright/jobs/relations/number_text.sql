-- The whole number that each readable amount or count stands for.
SELECT text, try_cast(trim(text, ' ') AS DECIMAL(38, 0)) AS number
FROM (
    SELECT unnest([annualrevenue, annualfxvolume__c]) AS text FROM lead_landing
    UNION SELECT unnest([annualrevenue, numberofemployees]) FROM legacy_lead_landing
)
WHERE regexp_full_match(text, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
