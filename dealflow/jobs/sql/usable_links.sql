-- The distinct links that have both a URL and a company.
SELECT DISTINCT profile_url, company_id, registry_id
FROM crosswalk
WHERE profile_url IS NOT NULL AND company_id IS NOT NULL
