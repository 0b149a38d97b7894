WITH banded AS (
    SELECT channelpartneraccount__c AS account_id, band_id, id AS lead_id
    FROM band_leads_by_size JOIN latest_lead USING (id)
)
SELECT account_id, account_name, band_id, band_name, count(lead_id) AS lead_count
FROM account_band_grid LEFT JOIN banded USING (account_id, band_id)
WHERE account_id IN (SELECT id FROM latest_account WHERE account_type = 'Partner' AND isdeleted IS NOT TRUE)
GROUP BY ALL
