"""Schema definitions for the raw tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql.types import StructType

from zonewright.sources.extracts import LINE_SCHEMA

# Metadata columns that the loader adds to every landed row. Rows with the same row_seq are duplicates.
_LOAD_COLUMNS = """
    partition_year decimal(38,0), partition_month decimal(38,0), partition_day decimal(38,0),
    load_datetime timestamp_ntz, sfk_record_create_dt timestamp_ntz, sfk_record_update_dt timestamp_ntz,
    input_file_name string, is_active varchar(1), row_seq long"""

# The business columns of the CRM's lead table, in table order.
_LEAD_COLUMNS = """
    id string, isdeleted boolean, masterrecordid string, lastname string, firstname string, salutation string,
    middlename string, suffix string, name string, recordtypeid string, title string, company string, street string,
    city string, state string, postalcode string, country string, statecode string, countrycode string,
    latitude decimal(38,16), longitude decimal(38,16), geocodeaccuracy string, address string, phone string,
    mobilephone string, fax string, email string, website string, photourl string, description string,
    leadsource string, status string, industry string, rating string, currencyisocode string, annualrevenue string,
    numberofemployees decimal(38,0), ownerid string, hasoptedoutofemail boolean, isconverted boolean,
    converteddate timestamp_ntz, convertedaccountid string, convertedcontactid string,
    convertedopportunityid string, isunreadbyowner boolean, createddate timestamp_ntz, createdbyid string,
    lastmodifieddate timestamp_ntz, lastmodifiedbyid string, systemmodstamp timestamp_ntz,
    lastactivitydate timestamp_ntz, donotcall boolean, hasoptedoutoffax boolean, lastvieweddate timestamp_ntz,
    lastreferenceddate timestamp_ntz, lasttransferdate timestamp_ntz, jigsaw string, jigsawcontactid string,
    emailbouncedreason string, emailbounceddate timestamp_ntz, pronouns string, genderidentity string,
    firstcalldatetime timestamp_ntz, firstemaildatetime timestamp_ntz, activitymetricid string,
    ispriorityrecord boolean, pi__needs_score_synced__c boolean, pi__pardot_last_scored_at__c timestamp_ntz,
    pi__campaign__c string, pi__comments__c string, pi__conversion_date__c timestamp_ntz,
    pi__conversion_object_name__c string, pi__conversion_object_type__c string, pi__created_date__c timestamp_ntz,
    pi__first_activity__c timestamp_ntz, pi__first_search_term__c string, pi__first_search_type__c string,
    pi__first_touch_url__c string, pi__grade__c string, pi__last_activity__c timestamp_ntz, pi__notes__c string,
    pi__pardot_hard_bounced__c boolean, pi__score__c decimal(38,16), pi__url__c string, pi__utm_campaign__c string,
    pi__utm_content__c string, pi__utm_medium__c string, pi__utm_source__c string, pi__utm_term__c string,
    annualfxvolume__c string, bf_leadid__c string, caslconsenttype__c string,
    caslexpressconsentdate__c timestamp_ntz, caslexpressconsenttype__c string,
    caslimpliedconsentdate__c timestamp_ntz, dnbconnect__d_b_connect_company_profile__c string,
    caslimpliedconsenttype__c string, count_activities__c decimal(38,16),
    dnbconnect__d_b_connect_contact_profile__c string, leadrecycledate__c timestamp_ntz, companyoverview__c string,
    gong__actively_being_in_a_flow__c boolean, gong__current_flow_id__c string,
    dayssincelastactivity__c decimal(38,16), disqualificationdate__c timestamp_ntz,
    disqualificationreason__c string, gong__current_flow_name__c string, gong__current_flow_step_number__c string,
    emailoptindate__c timestamp_ntz, emailoptoutdate__c timestamp_ntz, email_bounced_date__c timestamp_ntz,
    email_bounced_reason__c string, firsttouchcampaign__c string, for_how_long_sitting_in_a_queue__c timestamp_ntz,
    isctpsregistered__c boolean, jobtitleexpertise__c string, jobtitlelevel__c string,
    languagepreference_old__c string, lasttouchcampaign__c string, leadid_18digit__c string,
    maldate__c timestamp_ntz, mqlcampaign__c string, mqldate__c timestamp_ntz, pardot_annualfxvolume__c string,
    pardot_annualrevenue__c string, pardot_contactinquiry__c string, productstobeoffered__c string,
    recycleddate__c timestamp_ntz, saldate__c timestamp_ntz, spldate__c timestamp_ntz, subsegment__c string,
    substatus__c string, leadersegment__c string, strategicsegment__c string, isflowstatusupdate__c boolean,
    isleadrecycled__c boolean, currencies__c string, leadcurrency__c string, languagepreference__c string,
    channelpartneraccount__c string, referalrevieweddate__c timestamp_ntz,
    caslimpliedconsentexpirationdate__c timestamp_ntz, ctpscheckeddate__c timestamp_ntz,
    dnbconnect__d_b_contact_match_driver__c string, dnbconnect__d_b_match_confidence_code__c decimal(38,16),
    dnbconnect__d_b_match_data_profile__c string, dnbconnect__d_b_match_grade__c string,
    dnbconnect__d_b_match_type__c string, dnbconnect__d_b_name_match_score__c decimal(38,16),
    dnbconnect__dunstradedup__c boolean, dnbconnect__matchedduns__c string, dnbconnectduns__c string,
    bf_leadcreatedbyid__c string, bf_leadcreatedbyname__c string, bf_leadcreateddate__c timestamp_ntz,
    leadgenerator__c string, convertedfromleadaccount__c boolean, convertedfromleadcontact__c boolean,
    primarycompetitor__c string, gong__current_flow_step_type__c string,
    gong__current_flow_task_due_date__c timestamp_ntz, gong__current_flow_user_name__c string,
    gong__flow_execution_id__c string, gong__flow_status__c string, domain__c string, leadallocation__c boolean,
    matchingkey__c string, gbptype__c string, region__c string, salesperson__c string,
    zvc__iscreatedbyzoomapp__c boolean, recyclelead__c boolean, disclaimer__c string,
    hasoptedoutofmarketingemail__c boolean, isdonotemail__c boolean, isell__oskeyid__c string,
    dnb_exclude_company__c boolean, utmcampaign__c string, utmchannelpartner__c string, utmcontent__c string,
    utmmedium__c string, utmsource__c string, utmterm__c string, lid__linkedin_company_id__c string,
    lid__linkedin_member_token__c string, channelpartnertype__c string, expectednumberofreferrals__c decimal(38,16),
    ndasigned__c string, referraldatetime__c timestamp_ntz, referralreviewstatus__c string,
    referralreviewedby__c string, referralreviewerscomment__c string, referredby__c string,
    referred_by_entity__c string, existingcontactbypass__c boolean, referrerfullname__c string"""

# Lead columns that jobs reference by name. Selecting only these makes query planning much faster.
_NAMED_LEAD_COLUMNS = """
    id isdeleted masterrecordid bf_leadid__c firstname lastname jobtitlelevel__c email phone hasoptedoutofemail
    company industry domain__c dnbconnectduns__c country region__c numberofemployees annualrevenue annualfxvolume__c
    currencyisocode leadsource rating gbptype__c firsttouchcampaign__c leadersegment__c subsegment__c
    strategicsegment__c channelpartneraccount__c channelpartnertype__c ownerid createdbyid lastmodifiedbyid
    salesperson__c status isconverted convertedaccountid createddate maldate__c mqldate__c saldate__c converteddate
    lastmodifieddate systemmodstamp lastactivitydate
""".split()

# Required business columns for each landing table.
_LANDING_COLUMNS = {
    "lead": _LEAD_COLUMNS,
    "legacy_lead": """
        id string, isdeleted string, firstname string, lastname string, company string, email string,
        phone string, country string, status string, leadsource string, annualrevenue string,
        numberofemployees string, isconverted string, createddate string, mal_date__c string,
        duns_number__c string, ownerid string, description string""",
    "prospect": """
        id long, firstname string, lastname string, company string, email string, phone string,
        country string, score int, campaign string, opted_out boolean, crm_lead_id string,
        createddate timestamp_ntz""",
    "account": """
        id string, isdeleted boolean, name string, account_type string, parentid string, dunsnumber string,
        domain__c string, billingcountry string, industry string, ownerid string""",
    "activity": """
        id long, whoid string, ownerid string, activity_type string, status string, subject string,
        activitydatetime timestamp_ntz, duration_seconds int""",
    "user": "id string, name string, email string, team string, managerid string, isactive boolean",
}

ENTITIES = tuple(_LANDING_COLUMNS)

_TABLE_SCHEMAS = {
    **{
        f"{entity}_landing": f"{columns}, {_LOAD_COLUMNS}"
        for entity, columns in _LANDING_COLUMNS.items()
    },
    "extract_lines": LINE_SCHEMA,
    "currency_rates": """
        rate_id long, currencyisocode string, valid_from timestamp_ntz, valid_to timestamp_ntz,
        usd_per_unit decimal(12,6)""",
    "size_bands": "band_id long, band_name string, min_employees long, max_employees long",
}


def declared_schema(table: str) -> StructType:
    """Return the required schema of a raw table."""
    return StructType.fromDDL(_TABLE_SCHEMAS[table])


def working_schema(table: str) -> StructType:
    """Return the declared schema, excluding lead columns that no job references by name."""
    schema = declared_schema(table)
    unused_columns = (
        set(business_columns(schema.names)) - set(_NAMED_LEAD_COLUMNS)
        if table == "lead_landing"
        else ()
    )
    return StructType([field for field in schema if field.name not in unused_columns])


def business_columns(columns: Sequence[str]) -> list[str]:
    """Return a landing table's columns, excluding the id and load metadata columns."""
    technical_columns = {"id", *StructType.fromDDL(_LOAD_COLUMNS).names}
    return [name for name in columns if name not in technical_columns]
