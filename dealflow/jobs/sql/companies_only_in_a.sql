-- The URLs that only source A's topic list holds.
-- uses: company_universe
SELECT DISTINCT profile_url FROM company_universe WHERE NOT in_b
