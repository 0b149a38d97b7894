SELECT date_trunc('month', createddate)::DATE AS cohort_month, leadsource AS lead_source, count(*) AS lead_count,
    count(maldate__c) AS mal_count, count(mqldate__c) AS mql_count, count(saldate__c) AS sal_count,
    count(*) FILTER (isconverted) AS converted_count, converted_count / lead_count AS conversion_rate
FROM latest_lead WHERE isdeleted IS NOT TRUE GROUP BY cohort_month, lead_source
