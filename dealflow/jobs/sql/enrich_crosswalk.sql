-- Every link with its organization and its status.
SELECT
    x.profile_url, x.registry_id, x.company_id, o.org_uuid,
    CASE
        WHEN x.profile_url IS NULL OR (x.registry_id IS NULL AND x.company_id IS NULL) THEN 'incomplete'
        WHEN o.org_uuid IS NULL THEN 'stale'
        WHEN (SELECT count(*) FROM organizations p WHERE p.profile_url = x.profile_url) > 1 THEN 'ambiguous'
        WHEN (SELECT count(DISTINCT y.company_id) FROM crosswalk y WHERE y.profile_url = x.profile_url) > 1
            THEN 'ambiguous'
        ELSE 'ok'
    END AS link_status
FROM crosswalk x
LEFT JOIN organizations o ON o.profile_url = x.profile_url
