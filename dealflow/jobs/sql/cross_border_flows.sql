-- Money from each investor region to each target region, by year and over all years.
WITH cells AS (
    SELECT
        investor_region, target_region, deal_year,
        coalesce(sum(disclosed_value), 0) AS disclosed_sum,
        coalesce(sum(estimated_value), 0) AS estimated_sum,
        count(DISTINCT deal_id) AS deals,
        count(DISTINCT investor_id) AS investors
    FROM masked_deals
    GROUP BY investor_region, target_region, ROLLUP (deal_year)
)
SELECT *, estimated_sum / nullif(sum(estimated_sum) OVER (PARTITION BY target_region, deal_year), 0) AS inflow_share
FROM cells
