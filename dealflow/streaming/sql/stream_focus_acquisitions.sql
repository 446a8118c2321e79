-- Purchases of US companies by Chinese or Chinese-owned buyers.
SELECT DISTINCT
    a.acquisition_uuid, a.acquired_on, a.acquiree_uuid, a.acquirer_uuid,
    coalesce(parent.country_code, a.acquirer_country_code) AS buyer_country,
    coalesce(a.acquirer_country_code NOT IN ('CHN', 'HKG'), true) AS through_parent
FROM acquisitions a
LEFT JOIN organizations buyer ON buyer.org_uuid = a.acquirer_uuid
LEFT JOIN organizations parent ON parent.org_uuid = buyer.parent_uuid
WHERE a.acquiree_country_code = 'USA' AND buyer_country IN ('CHN', 'HKG')
