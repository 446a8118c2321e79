-- Source A's purchases of never-listed companies from 2013.
SELECT DISTINCT
    a.acquisition_uuid, year(a.acquired_on)::INTEGER AS deal_year, a.acquired_on, a.price_usd,
    a.acquiree_uuid AS org_uuid, a.acquiree_name AS org_name,
    a.acquiree_country_code AS country_code, a.acquiree_province AS province,
    target.profile_url, target.org_status,
    a.acquirer_uuid AS investor_uuid, a.acquirer_name AS investor_name,
    a.acquirer_country_code AS investor_country, a.acquirer_province AS investor_province,
    parent.org_name AS parent_name, parent.country_code AS parent_country,
    x.company_id, x.registry_id, b.nation_code AS b_country
FROM acquisitions a
LEFT JOIN organizations target ON target.org_uuid = a.acquiree_uuid
LEFT JOIN organizations buyer ON buyer.org_uuid = a.acquirer_uuid
LEFT JOIN organizations parent ON parent.org_uuid = buyer.parent_uuid
LEFT JOIN crosswalk x ON x.profile_url = target.profile_url AND x.company_id IS NOT NULL
LEFT JOIN b_companies b ON b.company_id = x.company_id
WHERE year(a.acquired_on) >= 2013 AND NOT EXISTS (SELECT 1 FROM ipos i WHERE i.org_uuid = a.acquiree_uuid)
