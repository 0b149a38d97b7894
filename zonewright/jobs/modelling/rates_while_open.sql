SELECT id, rate_id, valid_from, usd_per_unit FROM latest_lead JOIN currency_rates USING (currencyisocode)
WHERE valid_from BETWEEN createddate AND converteddate
