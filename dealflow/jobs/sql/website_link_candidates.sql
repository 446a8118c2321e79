-- Unlinked source B companies whose web host one record in each source uses.
WITH addresses AS (
    SELECT org_uuid, NULL AS company_id, homepage_url AS address FROM organizations
    UNION ALL
    SELECT NULL, company_id, website FROM b_companies
),
hosts AS (
    SELECT
        org_uuid,
        company_id,
        translate(trim(address, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS lowered,
        regexp_replace(regexp_replace(regexp_replace(lowered, '^https?://', ''), '^www\.', ''), '(?s)[/?#:].*', '')
            AS host
    FROM addresses
),
sole AS (
    SELECT host, min(org_uuid) AS org_uuid, min(company_id) AS company_id
    FROM hosts
    WHERE host <> ''
    GROUP BY host
    HAVING count(hosts.org_uuid) = 1 AND count(hosts.company_id) = 1
)
SELECT company_id, company_name, org_uuid, org_name, profile_url, host
FROM sole
JOIN organizations USING (org_uuid)
JOIN b_companies USING (company_id)
WHERE NOT EXISTS (SELECT 1 FROM crosswalk x WHERE x.company_id = sole.company_id AND x.profile_url IS NOT NULL)
