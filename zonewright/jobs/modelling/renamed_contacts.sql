SELECT * FROM mapped_contacts AS renamed (source_system_name, source_system_record_id, full_name, revenue_, created_at)
