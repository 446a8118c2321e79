-- The ten best funded companies of each region and year.
WITH companies AS (
    SELECT
        target_region, deal_year, company_url, sum(disclosed_value) AS disclosed_sum, count(DISTINCT deal_id) AS deals
    FROM (
        SELECT DISTINCT target_region, deal_year, company_url, deal_id, investor_id, disclosed_value
        FROM masked_deals
    )
    WHERE disclosed_value > 0
    GROUP BY ALL
),
ranked AS (
    SELECT
        target_region, deal_year,
        row_number() OVER (market ORDER BY round(disclosed_sum, 6) DESC, company_url)::INTEGER AS place,
        company_url, disclosed_sum, deals,
        disclosed_sum / sum(disclosed_sum) OVER market AS region_share
    FROM companies
    WINDOW market AS (PARTITION BY target_region, deal_year)
)
SELECT *, sum(region_share) OVER (PARTITION BY target_region, deal_year ORDER BY place) AS running_share
FROM ranked
WHERE place <= 10
