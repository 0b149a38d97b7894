-- The latest leads within each two-monthly delivery.
SELECT * FROM lead_version QUALIFY place = max(place) OVER (PARTITION BY id, batch)
