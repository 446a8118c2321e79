-- Each company's earliest purchase.
SELECT
    acquiree_uuid, acquisition_uuid, acquired_on, price_usd, acquirer_uuid,
    count(DISTINCT acquisition_uuid) OVER (PARTITION BY acquiree_uuid) AS purchases
FROM acquisitions
WHERE acquiree_uuid IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY acquiree_uuid
    ORDER BY
        acquired_on NULLS LAST, acquisition_uuid, updated_at DESC, price_usd DESC NULLS LAST, acquirer_uuid NULLS LAST
) = 1
