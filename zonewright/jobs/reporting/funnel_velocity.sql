WITH steps AS (
    SELECT region__c AS region,
        unnest(['created_to_mal', 'mal_to_mql', 'mql_to_sal', 'sal_to_converted']) AS funnel_step,
        (
            epoch_us(unnest([maldate__c, mqldate__c, saldate__c, converteddate]))
            - epoch_us(unnest([createddate, maldate__c, mqldate__c, saldate__c]))
        ) / 3.6e9 AS duration
    FROM latest_lead WHERE isdeleted IS NOT TRUE
)
SELECT region, funnel_step, count(*) AS lead_count, avg(duration) AS mean_hours,
    quantile_cont(duration, 0.5) AS median_hours, quantile_cont(duration, 0.9) AS p90_hours
FROM steps WHERE duration >= 0 GROUP BY ALL
