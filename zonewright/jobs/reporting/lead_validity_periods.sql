WITH counted AS (
    SELECT *, [status, ownerid, isdeleted::VARCHAR] AS tracked FROM lead_version WHERE sfk_record_update_dt IS NOT NULL
    QUALIFY place = max(place) OVER (PARTITION BY id, sfk_record_update_dt)
), starts AS (
    SELECT * FROM counted QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY id ORDER BY place)
)
SELECT id, (row_number() OVER in_order)::INTEGER AS version_no, status, ownerid, isdeleted,
    sfk_record_update_dt AS valid_from, lead(sfk_record_update_dt) OVER in_order AS valid_to,
    valid_to IS NULL AS is_current
FROM starts WINDOW in_order AS (PARTITION BY id ORDER BY place)
