SELECT crm_lead_id, max(coalesce(l.company, p.company)) AS company,
    max(coalesce(l.phone, p.phone)) FILTER (l.id IS NOT NULL) AS phone,
    max(coalesce(p.company, l.company)) AS company_incoming_first, max(p.sfk_record_update_dt) AS newest_update
FROM latest_prospect AS p LEFT JOIN latest_lead AS l ON l.id = crm_lead_id
WHERE crm_lead_id IS NOT NULL GROUP BY crm_lead_id
