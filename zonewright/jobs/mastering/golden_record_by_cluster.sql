SELECT entity_id,
    any_value(lastname ORDER BY list_position(['sfdc', 'legacy', 'marketing'], system), lastname DESC) AS lastname,
    any_value(email ORDER BY list_position(['sfdc', 'legacy', 'marketing'], system), email DESC) AS email,
    any_value(company ORDER BY list_position(['sfdc', 'legacy', 'marketing'], system), company DESC) AS company,
    any_value(phone ORDER BY list_position(['marketing', 'sfdc', 'legacy'], system), phone DESC) AS phone,
    count(*) AS record_count, count(DISTINCT system)::INTEGER AS system_count
FROM contact_person WHERE state = 'new' GROUP BY entity_id
