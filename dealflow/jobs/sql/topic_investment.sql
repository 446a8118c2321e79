-- Deals and money of the deal table by region and year.
-- uses: investment_fact
WITH kept AS (
    SELECT * FROM investment_fact
),
grid AS (
    SELECT *, unnest((SELECT list(DISTINCT deal_year) FROM kept)) AS deal_year
    FROM (SELECT DISTINCT target_region FROM kept)
)
SELECT
    target_region, deal_year,
    count(DISTINCT deal_id) AS deals,
    coalesce(sum(disclosed_value), 0) AS disclosed_sum,
    coalesce(sum(estimated_value), 0) AS estimated_sum
FROM grid
LEFT JOIN kept USING (target_region, deal_year)
GROUP BY target_region, deal_year
