-- Deals and money of the eight next-largest target countries.
WITH kept AS (
    SELECT * FROM (
        SELECT * REPLACE (
            CASE target_country
                WHEN 'GBR' THEN 'UK' WHEN 'CA' THEN 'CAN' WHEN 'IS' THEN 'ISR' WHEN 'IN' THEN 'IND'
                WHEN 'DE' THEN 'DEU' WHEN 'SG' THEN 'SGP' WHEN 'JP' THEN 'JPN' WHEN 'FR' THEN 'FRA'
                ELSE target_country
            END AS target_country
        )
        FROM masked_deals
    )
    WHERE target_country IN ('UK', 'CAN', 'ISR', 'IND', 'SGP', 'JPN', 'FRA', 'DEU')
),
grid AS (
    SELECT *, unnest((SELECT list(DISTINCT deal_year) FROM kept)) AS deal_year
    FROM (SELECT DISTINCT target_country, deal_kind FROM kept)
)
SELECT
    target_country, deal_kind, deal_year,
    count(DISTINCT deal_id) AS deals,
    coalesce(sum(estimated_value), 0) AS estimated_sum,
    coalesce(sum(disclosed_value), 0) AS disclosed_sum
FROM grid
LEFT JOIN kept USING (target_country, deal_kind, deal_year)
GROUP BY target_country, deal_kind, deal_year
