-- The median distinct round total of every group of the five levels, per deal kind.
-- uses: attributed_deals
SELECT
    CASE grouping(deal_year, target_country, investment_type)
        WHEN 0 THEN 1 WHEN 1 THEN 2 WHEN 2 THEN 3 WHEN 4 THEN 4 ELSE 5
    END AS level,
    deal_kind, deal_year, target_country, investment_type,
    count(DISTINCT round_total) AS value_count,
    median(DISTINCT round_total) AS median
FROM attributed_deals
WHERE round_total IS NOT NULL
GROUP BY deal_kind, GROUPING SETS (
    (deal_year, target_country, investment_type),
    (deal_year, target_country),
    (deal_year, investment_type),
    (target_country, investment_type),
    (deal_year)
)
HAVING (deal_year IS NOT NULL OR grouping(deal_year) = 1)
    AND (target_country IS NOT NULL OR grouping(target_country) = 1)
    AND (investment_type IS NOT NULL OR grouping(investment_type) = 1)
