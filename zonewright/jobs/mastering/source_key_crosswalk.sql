SELECT system AS source_system_name, id AS source_system_record_id,
    md5(system || '-' || coalesce(id, '_null_')) AS row_id,
    count(*) AS landed_rows, min(load_datetime) AS first_loaded, max(load_datetime) AS last_loaded,
    count(*) OVER (PARTITION BY row_id) > 1 AS key_collides
FROM contact_landed GROUP BY system, id
