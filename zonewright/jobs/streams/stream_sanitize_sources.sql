SELECT md5(system || '-' || coalesce(c.id, '_null_')) AS row_id, system AS source_system_name,
    c.id AS source_system_record_id, c.row_seq, email_key, status AS lead_status, team AS owner_team,
    c.sfk_record_update_dt AS landing_updated_date_time
FROM contact_landed AS c LEFT JOIN latest_user AS own ON own.id = ownerid
