SELECT email_key,
    any_value(company ORDER BY list_position(['sfdc', 'legacy', 'marketing'], system), company DESC) AS company,
    any_value(phone ORDER BY list_position(['marketing', 'sfdc', 'legacy'], system), phone DESC) AS phone,
    count(*) AS record_count, max(sfk_record_update_dt) AS newest_update
FROM latest_contact WHERE email_key IS NOT NULL GROUP BY email_key
