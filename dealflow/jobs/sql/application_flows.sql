-- Estimated money by region, application code and year.
WITH kept AS (
    SELECT * FROM masked_deals WHERE application_code IS NOT NULL
),
grid AS (
    SELECT *, unnest((SELECT list(DISTINCT deal_year) FROM kept)) AS deal_year
    FROM (SELECT DISTINCT target_region, application_code FROM kept)
)
SELECT
    target_region, application_code, deal_year,
    coalesce(sum(estimated_value), 0) AS estimated_sum
FROM grid
LEFT JOIN kept USING (target_region, application_code, deal_year)
GROUP BY target_region, application_code, deal_year
