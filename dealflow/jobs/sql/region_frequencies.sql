-- All regions by falling number of rows, as target and as investor.
SELECT
    side,
    row_number() OVER (PARTITION BY side ORDER BY count(*) DESC, region)::INTEGER AS place,
    region,
    count(*) AS row_count
FROM (
    SELECT 'target' AS side, target_region AS region FROM masked_deals
    UNION ALL
    SELECT 'investor', investor_region FROM masked_deals
)
GROUP BY side, region
