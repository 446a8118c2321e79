-- The master list of both sources' topic companies.
-- uses: described_organizations described_b_companies b_identifiers resolved_b_companies
WITH side_a AS (
    SELECT o.org_uuid, o.profile_url AS a_url, i.company_id AS a_company_id, i.registry_id AS a_registry_id, 1 AS in_a
    FROM described_organizations o
    LEFT JOIN b_identifiers i ON i.profile_url = o.profile_url
    WHERE o.on_topic AND o.primary_role = 'company' AND o.total_funding_usd IS NOT NULL
),
side_b AS (
    SELECT r.profile_url AS b_url, b.company_id AS b_company_id, b.registry_id AS b_registry_id, 1 AS in_b
    FROM described_b_companies b
    JOIN resolved_b_companies r ON r.company_id = b.company_id
    WHERE b.on_topic
),
paired AS (
    SELECT * FROM side_a FULL JOIN side_b ON a_url = b_url
)
SELECT DISTINCT
    o.org_uuid, a_url, a_company_id, a_registry_id, in_a, b_url, b_company_id, b_registry_id, in_b,
    o.org_name, o.homepage_url, o.country_code, o.description,
    coalesce(linked.company_name, own.company_name) AS company_name,
    coalesce(linked.website, own.website) AS website,
    coalesce(linked.nation_code, own.nation_code) AS nation_code,
    coalesce(linked.b_description, own.b_description) AS b_description
FROM paired p
LEFT JOIN (SELECT org_uuid, profile_url FROM organizations WHERE long_description IS NOT NULL) backfill
    ON backfill.profile_url = CASE WHEN in_a IS NULL THEN b_url END
LEFT JOIN described_organizations o ON o.org_uuid = coalesce(p.org_uuid, backfill.org_uuid)
LEFT JOIN described_b_companies linked ON linked.company_id = a_company_id
LEFT JOIN described_b_companies own ON own.company_id = b_company_id
