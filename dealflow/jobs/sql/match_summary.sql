-- How many of source A's company-years and companies source B has too.
-- uses: reconciled_totals
SELECT
    count(a_company_id) AS rows_a,
    count(a_company_id) FILTER (b_company_id IS NOT NULL) AS matched_rows,
    count(a_company_id) FILTER (b_company_id IS NULL) AS unmatched_rows,
    count(DISTINCT profile_url) FILTER (a_company_id IS NOT NULL) AS companies_a,
    count(DISTINCT profile_url) FILTER (b_company_id IS NOT NULL) AS companies_b,
    count(DISTINCT profile_url) - companies_b AS companies_a_only
FROM reconciled_totals
