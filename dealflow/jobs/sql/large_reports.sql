-- The 14 headline tables for shares above 100 million.
-- uses: replicate_reports
SELECT report_name, target_region, focus_flag, deal_kind, deal_year, cell_value
FROM replicate_reports
WHERE report_set = 'large'
