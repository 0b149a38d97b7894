SELECT id, numberofemployees, band_id, band_name FROM latest_lead
LEFT JOIN size_bands
    ON numberofemployees >= min_employees AND (max_employees IS NULL OR numberofemployees < max_employees)
