WITH offers AS (
    SELECT *, [status, ownerid, email, company, isdeleted::VARCHAR] AS tracked
    FROM lead_version, range(1, 7) AS runs (run)
    WHERE run = 6 OR load_datetime < make_date(2024, run + 1, 1)
    QUALIFY place = max(place) OVER (PARTITION BY id, run)
), writes AS (
    SELECT * FROM offers QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY id ORDER BY run)
)
SELECT id, status, ownerid, email, company, isdeleted, 'b' || min(run) OVER of_lead AS created_batch_id,
    'b' || run AS updated_batch_id, (count(*) OVER of_lead)::INTEGER AS record_version
FROM writes WINDOW of_lead AS (PARTITION BY id) QUALIFY run = max(run) OVER of_lead
