-- US deals and companies, and the companies reached by focus or unknown investors.
SELECT
    count(DISTINCT deal_id) AS deals,
    count(DISTINCT company_url) AS companies,
    count(DISTINCT company_url) FILTER (focus_flag = 1) AS focus_companies,
    count(DISTINCT company_url) FILTER (investor_country IS NULL) AS unknown_investor_companies
FROM masked_deals
WHERE target_region = 'USA'
