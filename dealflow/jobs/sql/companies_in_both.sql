-- The URLs that both topic lists hold.
-- uses: company_universe
SELECT DISTINCT profile_url FROM company_universe WHERE in_a AND in_b
