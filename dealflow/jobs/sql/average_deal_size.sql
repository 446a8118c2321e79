-- The mean disclosed size of a whole deal.
WITH kept AS (
    SELECT * FROM masked_deals WHERE disclosed_value IS NOT NULL
),
grid AS (
    SELECT *, unnest((SELECT list(DISTINCT deal_year) FROM kept)) AS deal_year
    FROM (SELECT DISTINCT target_region, deal_kind FROM kept)
)
SELECT
    target_region, deal_kind, deal_year,
    coalesce(sum(disclosed_value), 0) AS disclosed_sum,
    count(DISTINCT deal_id) AS deals,
    disclosed_sum / greatest(deals, 1) AS average_size
FROM grid
LEFT JOIN kept USING (target_region, deal_kind, deal_year)
GROUP BY target_region, deal_kind, deal_year
