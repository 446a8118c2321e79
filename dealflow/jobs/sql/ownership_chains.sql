-- Every organization that hangs below a topmost owner, found by walking down from those owners.
WITH RECURSIVE below AS (
    SELECT org_uuid, org_uuid AS root, 0 AS hops, country_code AS top_country
    FROM organizations o
    WHERE NOT EXISTS (SELECT 1 FROM organizations p WHERE p.org_uuid = o.parent_uuid)
    UNION ALL
    SELECT o.org_uuid, b.root, b.hops + 1, coalesce(b.top_country, o.country_code)
    FROM below b
    JOIN organizations o ON o.parent_uuid = b.org_uuid
)
SELECT * FROM below
