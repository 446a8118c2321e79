-- The 12 tables by field of application and security relevance.
-- uses: replicate_reports
SELECT report_name, target_region, focus_flag, application_code, security_flag, deal_year, cell_value
FROM replicate_reports
WHERE report_set = 'application'
