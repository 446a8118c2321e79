-- Each source's topic rows and companies, and those without the other source's identifier.
-- uses: topic_companies_a topic_companies_b
SELECT
    'A' AS source_name,
    count(*) AS row_count,
    count(DISTINCT profile_url) AS companies,
    count(*) FILTER (company_id IS NULL) AS unlinked_rows,
    count(DISTINCT profile_url) FILTER (company_id IS NULL) AS unlinked_companies
FROM topic_companies_a
UNION ALL
SELECT
    'B',
    count(*),
    count(DISTINCT company_id),
    count(*) FILTER (profile_url IS NULL),
    count(DISTINCT company_id) FILTER (profile_url IS NULL)
FROM topic_companies_b
