WITH writes AS (
    SELECT * FROM lead_delivered
    QUALIFY place = max(place) OVER (PARTITION BY id ORDER BY list_position([2, 1, 3], batch))
)
SELECT id, date_trunc('month', createddate)::DATE AS created_month, status, ownerid, row_seq,
    'b' || batch AS written_batch_id, (count(*) OVER (PARTITION BY id))::INTEGER AS write_count
FROM writes QUALIFY place = max(place) OVER (PARTITION BY id)
