SELECT id, rate_id, l.currencyisocode, try_cast(number AS DECIMAL(18, 0)) AS annual_revenue,
    (annual_revenue::DECIMAL(19, 0) * usd_per_unit)::DECIMAL(31, 6) AS revenue_usd
FROM latest_lead AS l
LEFT JOIN number_text ON text = annualrevenue
LEFT JOIN currency_rates AS r
    ON r.currencyisocode = l.currencyisocode AND createddate >= valid_from AND createddate < coalesce(valid_to, 'infinity')
