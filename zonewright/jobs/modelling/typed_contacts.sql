SELECT source_system_name, source_system_record_id, full_name, number AS revenue_, moment AS created_at,
    NULL::INTEGER AS score
FROM renamed_contacts AS contact
LEFT JOIN number_text ON number_text.text = contact.revenue_
LEFT JOIN time_text ON time_text.text = contact.created_at
