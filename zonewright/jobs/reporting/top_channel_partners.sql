WITH partners AS (
    SELECT region__c AS region, channelpartneraccount__c AS channel_partner, count(*) AS lead_count,
        count(*) FILTER (isconverted) AS converted_count
    FROM latest_lead WHERE isdeleted IS NOT TRUE AND channel_partner IS NOT NULL GROUP BY ALL
)
SELECT region,
    (row_number() OVER (PARTITION BY region ORDER BY converted_count DESC, lead_count DESC, channel_partner))::INTEGER
        AS partner_rank,
    channel_partner, name AS partner_name, lead_count, converted_count
FROM partners LEFT JOIN latest_account ON id = channel_partner QUALIFY partner_rank <= 10
