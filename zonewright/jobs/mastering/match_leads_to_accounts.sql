WITH wanted AS (
    SELECT id, unnest([1, 2, 3]) AS rule_no, lower(trim(unnest([dnbconnectduns__c, domain__c, company]), ' ')) AS value
    FROM latest_lead
), offered AS (
    SELECT id AS account_id, ownerid AS account_owner, unnest([1, 2, 3]) AS rule_no,
        lower(trim(unnest([dunsnumber, domain__c, name]), ' ')) AS value
    FROM latest_account WHERE isdeleted IS NOT TRUE
), best AS (
    SELECT *, count(*) OVER (PARTITION BY id, rule_no) AS candidates FROM wanted JOIN offered USING (rule_no, value)
    WHERE value <> '' QUALIFY row_number() OVER (PARTITION BY id ORDER BY rule_no, account_id) = 1
)
SELECT id, ['duns', 'domain', 'name'][rule_no] AS match_rule, coalesce(candidates, 0) AS candidate_count,
    account_id, account_owner
FROM latest_lead LEFT JOIN best USING (id) WHERE isconverted IS NOT TRUE
