SELECT 'legacy' AS "Source System Name", id AS "Source System Record Id",
    concat_ws(' ', trim(firstname, ' '), trim(lastname, ' ')) AS "Full Name",
    annualrevenue AS "Revenue ($)", createddate AS "Created - At"
FROM latest_legacy_lead
