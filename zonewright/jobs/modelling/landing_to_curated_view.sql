SELECT lead_id AS gdw_lead_id, lead_type, source_system_created_date AS lead_created_date, lead_last_modified_date,
    lead_last_source_update_date, lead_source_id, sales.number AS annual_sales, revenue.number AS annual_revenue,
    duns_number, last_activity_date, lead_source, lead_source_name, region, converted_account_source_id,
    sales_person_id, converted_account_id, owner_source_id, owner_id, created_by_source_id,
    source_system_created_by_id AS created_by_id, lead_status, isdeleted, country, isconverted, channel_partner,
    channel_partner_type AS partner_type, sub_segment, strategic_segment, mal_date, new_mql_date, sal_date,
    converted_date, owner_l4_manager, leader_segment
FROM map_sales_lead AS mapped
LEFT JOIN number_text AS sales ON sales.text = mapped.annual_sales
LEFT JOIN number_text AS revenue ON revenue.text = mapped.annual_revenue
