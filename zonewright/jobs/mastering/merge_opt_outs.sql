SELECT email_key, bool_or(hasoptedoutofemail) AS crm_opted_out, bool_or(opted_out) AS marketing_opted_out,
    count(*) AS record_count, count(*) FILTER ((hasoptedoutofemail OR opted_out) IS NOT TRUE) AS records_to_correct
FROM latest_contact WHERE system <> 'legacy' AND email_key IS NOT NULL
GROUP BY email_key HAVING records_to_correct < record_count
