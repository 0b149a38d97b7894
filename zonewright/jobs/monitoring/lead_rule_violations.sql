WITH judged AS (
    SELECT id, row_seq,
        [time FOR time IN [createddate, maldate__c, mqldate__c, saldate__c, converteddate] IF time IS NOT NULL]
            AS times,
        coalesce(status, '') NOT IN ('New', 'Working', 'Qualified', 'Accepted', 'Converted', 'Disqualified', 'Recycled')
            AS unknown_status,
        trim(coalesce(ownerid, ''), ' ') = '' AS missing_owner,
        isconverted AND (converteddate IS NULL OR convertedaccountid IS NULL) AS incomplete_conversion,
        times <> list_sort(times) AS milestones_out_of_order,
        NOT regexp_full_match(email, ' *[^@ ]+@[^@ ]+ *') AS bad_email,
        numberofemployees < 1 AS bad_employee_count
    FROM latest_lead
)
SELECT id, rule_name, row_seq FROM judged UNPIVOT (broken FOR rule_name IN (COLUMNS(* EXCLUDE (id, row_seq, times))))
WHERE broken
