SELECT id, deleted.flag AS isdeleted, converted.flag AS isconverted, revenue.number AS annualrevenue,
    employees.number AS numberofemployees, created.moment AS createddate, mal.moment AS mal_date__c,
    nullif(concat_ws(',',
        if(g.annualrevenue IS NOT NULL AND revenue.number IS NULL, 'annualrevenue', NULL),
        if(g.createddate IS NOT NULL AND created.moment IS NULL, 'createddate', NULL),
        if(g.isconverted IS NOT NULL AND converted.flag IS NULL, 'isconverted', NULL),
        if(g.isdeleted IS NOT NULL AND deleted.flag IS NULL, 'isdeleted', NULL),
        if(g.mal_date__c IS NOT NULL AND mal.moment IS NULL, 'mal_date__c', NULL),
        if(g.numberofemployees IS NOT NULL AND employees.number IS NULL, 'numberofemployees', NULL)
    ), '') AS failed_columns
FROM latest_legacy_lead AS g
LEFT JOIN flag_text AS deleted ON deleted.word = lower(trim(g.isdeleted, ' '))
LEFT JOIN flag_text AS converted ON converted.word = lower(trim(g.isconverted, ' '))
LEFT JOIN number_text AS revenue ON revenue.text = g.annualrevenue
LEFT JOIN number_text AS employees ON employees.text = g.numberofemployees
LEFT JOIN time_text AS created ON created.text = g.createddate
LEFT JOIN time_text AS mal ON mal.text = g.mal_date__c
