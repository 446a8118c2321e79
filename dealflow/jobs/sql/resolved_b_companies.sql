-- Source A's URL and key for every source B company, by its registry entry and by its company link.
WITH links AS (
    SELECT x.profile_url, x.registry_id, x.company_id, o.org_uuid
    FROM crosswalk x
    LEFT JOIN organizations o ON o.profile_url = x.profile_url
    WHERE x.profile_url IS NOT NULL
)
SELECT DISTINCT
    b.company_id,
    b.registry_id,
    coalesce(c.profile_url, r.profile_url) AS profile_url,
    coalesce(r.org_uuid, c.org_uuid) AS org_uuid
FROM b_companies b
LEFT JOIN links r ON r.registry_id = b.registry_id
LEFT JOIN links c ON c.company_id = b.company_id
