-- Source A's topic companies with source B's details and their application codes.
-- uses: eligible_companies b_identifiers described_b_companies
SELECT DISTINCT
    o.org_uuid, o.profile_url, o.org_name, o.homepage_url, o.description, i.company_id, i.registry_id,
    b.company_name, b.legal_name, b.website, b.nation_code, b.b_description, a.application_code
FROM eligible_companies o
LEFT JOIN b_identifiers i ON i.profile_url = o.profile_url
LEFT JOIN described_b_companies b ON b.company_id = i.company_id
LEFT JOIN applications a ON a.org_uuid = o.org_uuid
