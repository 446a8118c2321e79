-- Pairs of tables in one set with the same factors and no cell that differs.
-- uses: replicate_reports
SELECT report_set, a.report_name AS first_report, b.report_name AS second_report
FROM report_catalogue a
JOIN report_catalogue b USING (report_set, factors)
WHERE a.report_name < b.report_name
EXCEPT
SELECT report_set, a.report_name, b.report_name
FROM replicate_reports a
JOIN replicate_reports b USING (report_set, target_region, deal_year)
WHERE (a.focus_flag, a.deal_kind, a.application_code, a.security_flag)
        IS NOT DISTINCT FROM (b.focus_flag, b.deal_kind, b.application_code, b.security_flag)
    AND (
        (a.cell_value IS NULL) <> (b.cell_value IS NULL)
        OR abs(a.cell_value - b.cell_value) > 1e-9 * greatest(abs(a.cell_value), abs(b.cell_value))
    )
