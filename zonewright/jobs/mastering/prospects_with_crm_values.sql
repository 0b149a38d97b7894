SELECT p.id, crm_lead_id, coalesce(l.company, p.company) AS company, coalesce(l.phone, p.phone) AS phone
FROM latest_prospect AS p LEFT JOIN latest_lead AS l ON l.id = crm_lead_id
