-- The study's companies by the list that found them and by the deals they have.
-- uses: investment_fact
WITH reported AS (
    SELECT *, EXISTS (SELECT 1 FROM topic_companies_b b WHERE b.profile_url = f.company_url) AS on_b
    FROM investment_fact f
),
uncensored AS (
    SELECT profile_url
    FROM venture_deals_a LEFT JOIN exit_years USING (org_uuid)
    WHERE exit_year IS NULL OR deal_year <= exit_year
),
covered AS (
    SELECT DISTINCT
        profile_url,
        EXISTS (SELECT 1 FROM uncensored v WHERE v.profile_url = u.profile_url) AS funded,
        EXISTS (SELECT 1 FROM acquisitions_a a WHERE a.profile_url = u.profile_url) AS acquired
    FROM company_universe u
)
SELECT
    (SELECT count(DISTINCT company_url) FROM reported) AS fact_companies,
    (SELECT count(DISTINCT company_url) FROM reported WHERE on_b) AS on_list_b,
    (SELECT count(DISTINCT company_url) FROM reported WHERE NOT on_b) AS only_list_a,
    (SELECT count(DISTINCT company_url) FROM reported WHERE application_code IS NULL) AS unlabelled_companies,
    count(*) AS universe_companies,
    count(*) FILTER (funded) AS funded_companies,
    count(*) FILTER (acquired) AS acquired_companies,
    count(*) FILTER (funded OR acquired) AS deal_companies
FROM covered
