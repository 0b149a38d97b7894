WITH dated AS (
    SELECT make_date(2024, number, 1) AS snapshot_date, * FROM lead_version, range(2, 8) AS numbers (number)
), known AS (
    SELECT * FROM dated WHERE load_datetime < snapshot_date
    QUALIFY place = max(place) OVER (PARTITION BY id, snapshot_date)
), restated AS (
    SELECT * FROM dated WHERE sfk_record_update_dt < snapshot_date
    QUALIFY place = max(place) OVER (PARTITION BY id, snapshot_date)
)
SELECT snapshot_date, id, known.status AS known_status, known.ownerid AS known_owner,
    restated.status AS restated_status, restated.ownerid AS restated_owner,
    known.place IS NULL OR restated.place IS NULL OR known.status IS DISTINCT FROM restated.status
        OR known.ownerid IS DISTINCT FROM restated.ownerid AS is_restated
FROM known FULL JOIN restated USING (snapshot_date, id)
