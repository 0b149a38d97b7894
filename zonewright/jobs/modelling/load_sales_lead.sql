SELECT mapped.* EXCLUDE (run, mark) REPLACE (sales.number AS annual_sales, revenue.number AS annual_revenue)
FROM sales_lead_seen AS mapped
LEFT JOIN number_text AS sales ON sales.text = mapped.annual_sales
LEFT JOIN number_text AS revenue ON revenue.text = mapped.annual_revenue
WHERE mark IS NULL OR landing_updated_date_time > mark
QUALIFY run = max(run) OVER (PARTITION BY sales_lead_row_id)
