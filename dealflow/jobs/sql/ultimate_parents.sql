-- Each organization's topmost owner.
-- uses: ownership_chains
SELECT
    o.org_uuid, top.org_uuid AS ultimate_uuid, top.org_name AS ultimate_name, top.country_code AS ultimate_country,
    c.hops, c.root IS NULL AS in_loop
FROM organizations o
LEFT JOIN ownership_chains c ON c.org_uuid = o.org_uuid
LEFT JOIN organizations top ON top.org_uuid = c.root
