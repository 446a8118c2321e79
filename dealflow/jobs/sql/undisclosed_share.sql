-- The number and share of deals with an undisclosed row.
WITH kept AS (
    SELECT * FROM masked_deals
),
grid AS (
    SELECT *, unnest((SELECT list(DISTINCT deal_year) FROM kept)) AS deal_year
    FROM (SELECT DISTINCT target_region, deal_kind FROM kept)
)
SELECT
    target_region, deal_kind, deal_year,
    count(DISTINCT deal_id) AS deals,
    count(DISTINCT deal_id) FILTER (disclosed_value IS NULL) AS undisclosed_deals,
    undisclosed_deals / nullif(deals, 0) AS undisclosed_ratio
FROM grid
LEFT JOIN kept USING (target_region, deal_kind, deal_year)
GROUP BY target_region, deal_kind, deal_year
