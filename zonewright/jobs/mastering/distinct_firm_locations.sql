SELECT DISTINCT company, country FROM latest_lead
