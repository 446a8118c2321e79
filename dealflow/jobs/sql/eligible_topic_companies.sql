-- Source A's topic companies with the facts that made them eligible.
-- uses: eligible_companies
SELECT org_uuid, org_name, profile_url, country_code, org_status, last_funding_on FROM eligible_companies
