-- Each published table with its measure, factors and number of cells.
-- uses: replicate_reports
SELECT
    report_set, report_name, measure,
    array_to_string(['target_region'] || factors, ' ') AS factors,
    count(deal_year) AS cells
FROM report_catalogue
LEFT JOIN replicate_reports USING (report_set, report_name)
GROUP BY ALL
