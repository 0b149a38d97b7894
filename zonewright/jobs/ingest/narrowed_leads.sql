SELECT id, isdeleted, company, country, status, annualrevenue, ownerid, createddate FROM lead_landing
