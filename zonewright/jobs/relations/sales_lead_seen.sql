-- The mapped sales leads that each two-monthly run sees.
SELECT run, mark, md5('sfdc-' || l.id) AS lead_id,
    md5('sfdc-' || creator.id) AS source_system_created_by_id, l.createddate AS source_system_created_date,
    md5('sfdc-' || editor.id) AS source_system_updated_by_id, l.lastmodifieddate AS source_system_updated_date,
    l.id AS lead_source_id, l.region__c AS region, l.convertedaccountid AS converted_account_source_id,
    md5('sfdc-' || seller.id) AS sales_person_id, md5('sfdc-' || account.id) AS converted_account_id,
    l.ownerid AS owner_source_id, md5('sfdc-' || own.id) AS owner_id, l.status AS lead_status,
    l.isdeleted, l.country, l.isconverted, l.maldate__c AS mal_date, l.mqldate__c AS new_mql_date,
    l.saldate__c AS sal_date, l.converteddate AS converted_date, l.gbptype__c AS lead_type,
    l.lastmodifieddate AS lead_last_modified_date, l.systemmodstamp AS lead_last_source_update_date,
    l.annualfxvolume__c AS annual_sales, l.annualrevenue AS annual_revenue, l.dnbconnectduns__c AS duns_number,
    l.lastactivitydate AS last_activity_date, l.leadsource AS lead_source, l.firsttouchcampaign__c AS lead_source_name,
    l.createdbyid AS created_by_source_id, l.channelpartneraccount__c AS channel_partner,
    l.channelpartnertype__c AS channel_partner_type, l.leadersegment__c AS leader_segment,
    l.subsegment__c AS sub_segment, l.strategicsegment__c AS strategic_segment,
    l.sfk_record_update_dt AS landing_updated_date_time, up4.name AS owner_l4_manager,
    md5('sfdc-' || l.id) AS sales_lead_row_id
FROM lead_seen AS l
LEFT JOIN latest_account AS account ON account.id = l.convertedaccountid
LEFT JOIN latest_user AS creator ON creator.id = l.createdbyid
LEFT JOIN latest_user AS editor ON editor.id = l.lastmodifiedbyid
LEFT JOIN latest_user AS seller ON seller.id = l.salesperson__c
LEFT JOIN latest_user AS own ON own.id = l.ownerid
LEFT JOIN latest_user AS up1 ON up1.id = own.managerid
LEFT JOIN latest_user AS up2 ON up2.id = up1.managerid
LEFT JOIN latest_user AS up3 ON up3.id = up2.managerid
LEFT JOIN latest_user AS up4 ON up4.id = up3.managerid
