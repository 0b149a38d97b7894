SELECT md5(source_system_name || '-' || source_system_record_id) AS contact_row_id, * FROM stacked_contacts
