SELECT contact_row_id, source_system_name, source_system_record_id, created_at, full_name, revenue_, score
FROM keyed_contacts
