-- Source B's identifier pairs for each URL: every link with a registry entry, with every link with a company.
SELECT DISTINCT r.profile_url, c.company_id, coalesce(c.registry_id, r.registry_id) AS registry_id
FROM crosswalk r
LEFT JOIN crosswalk c ON c.profile_url = r.profile_url AND c.company_id IS NOT NULL
WHERE r.registry_id IS NOT NULL AND r.profile_url IS NOT NULL
