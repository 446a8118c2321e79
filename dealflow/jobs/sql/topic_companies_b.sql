-- Source B's private topic companies with source A's identifiers and their application codes.
-- uses: described_b_companies resolved_b_companies
SELECT DISTINCT
    b.company_id, b.registry_id, b.company_name, b.website, b.b_description,
    r.profile_url, r.org_uuid, a.application_code
FROM described_b_companies b
JOIN resolved_b_companies r ON r.company_id = b.company_id
LEFT JOIN applications a ON a.org_uuid = r.org_uuid
WHERE b.on_topic AND b.pubstatus <> 'P'
