-- Both sources' descriptions of the deal table's companies that have a row without a code.
-- uses: investment_fact
SELECT DISTINCT f.company_url, a.description, coalesce(b.b_description, a.b_description) AS b_description
FROM (SELECT DISTINCT company_url FROM investment_fact WHERE application_code IS NULL) f
LEFT JOIN topic_companies_a a ON a.profile_url = f.company_url
LEFT JOIN topic_companies_b b ON b.profile_url = f.company_url
