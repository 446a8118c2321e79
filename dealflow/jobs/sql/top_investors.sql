-- The ten investors with the most money in each target region.
WITH investors AS (
    SELECT
        target_region, investor_id, count(DISTINCT deal_id) AS deals, count(DISTINCT company_url) AS companies,
        min(deal_year) AS first_year, max(deal_year) AS last_year
    FROM masked_deals
    GROUP BY ALL
),
money AS (
    SELECT target_region, investor_id, coalesce(sum(estimated_value), 0) AS estimated_sum
    FROM (SELECT DISTINCT target_region, investor_id, deal_id, company_url, estimated_value FROM masked_deals)
    GROUP BY ALL
)
SELECT
    target_region,
    row_number() OVER (PARTITION BY target_region ORDER BY round(estimated_sum, 6) DESC, investor_id)::INTEGER AS place,
    investor_id, estimated_sum, deals, companies, first_year, last_year
FROM investors
JOIN money USING (target_region, investor_id)
QUALIFY place <= 10
