SELECT id, status, flag AS isconverted, number AS annualrevenue, moment AS createddate, sfk_record_update_dt
FROM quarterly_legacy_lead AS g
LEFT JOIN flag_text ON word = lower(trim(g.isconverted, ' '))
LEFT JOIN number_text ON number_text.text = g.annualrevenue
LEFT JOIN time_text ON time_text.text = g.createddate,
    (SELECT max(sfk_record_update_dt) AS mark FROM quarterly_legacy_lead WHERE run = 1)
WHERE run = 1 OR mark IS NULL OR sfk_record_update_dt > mark
QUALIFY run = max(run) OVER (PARTITION BY id)
