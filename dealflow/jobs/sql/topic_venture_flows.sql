-- Disclosed venture money into source A's topic companies by region and year.
-- uses: venture_stage_rounds eligible_companies
WITH kept AS (
    SELECT DISTINCT
        * EXCLUDE (updated_at),
        CASE
            WHEN country_code = 'USA' THEN 'USA'
            WHEN country_code IN ('CHN', 'HKG') THEN 'China'
            WHEN country_code IS NULL THEN 'Unknown'
            ELSE 'ROW'
        END AS target_region
    FROM venture_stage_rounds
    WHERE deal_year BETWEEN 2015 AND 2019 AND org_uuid IN (SELECT org_uuid FROM eligible_companies)
),
grid AS (
    SELECT *, unnest((SELECT list(DISTINCT deal_year) FROM kept)) AS deal_year
    FROM (SELECT DISTINCT target_region FROM kept)
)
SELECT
    target_region, deal_year,
    count(DISTINCT round_uuid) AS rounds,
    count(DISTINCT org_uuid) AS companies,
    coalesce(sum(raised_amount_usd / 1e6), 0) AS disclosed_sum
FROM grid
LEFT JOIN kept USING (target_region, deal_year)
GROUP BY target_region, deal_year
