SELECT * EXCLUDE (run, mark) FROM sales_lead_seen WHERE run = 3
