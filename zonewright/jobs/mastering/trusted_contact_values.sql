SELECT email_key,
    any_value(lastname ORDER BY list_position(['sfdc', 'legacy', 'marketing'], system), lastname DESC) AS lastname,
    any_value(phone ORDER BY list_position(['marketing', 'sfdc', 'legacy'], system), phone DESC) AS phone
FROM latest_contact WHERE email_key IS NOT NULL GROUP BY email_key
