-- Attributed deals in full, with their estimate and the level it came from.
-- uses: attributed_deals
WITH known AS (
    SELECT * FROM attributed_deals WHERE round_total IS NOT NULL
),
level_1 AS (
    SELECT deal_kind, deal_year, target_country, investment_type, median(DISTINCT round_total) AS m1
    FROM known GROUP BY ALL
),
level_2 AS (SELECT deal_kind, deal_year, target_country, median(DISTINCT round_total) AS m2 FROM known GROUP BY ALL),
level_3 AS (SELECT deal_kind, deal_year, investment_type, median(DISTINCT round_total) AS m3 FROM known GROUP BY ALL),
level_4 AS (
    SELECT deal_kind, target_country, investment_type, median(DISTINCT round_total) AS m4 FROM known GROUP BY ALL
),
level_5 AS (SELECT deal_kind, deal_year, median(DISTINCT round_total) AS m5 FROM known GROUP BY ALL)
SELECT
    d.*,
    coalesce(disclosed_value, coalesce(m1, m2, m3, m4, m5) / investor_count) AS estimated_value,
    CASE
        WHEN disclosed_value IS NOT NULL THEN 0
        WHEN m1 IS NOT NULL THEN 1
        WHEN m2 IS NOT NULL THEN 2
        WHEN m3 IS NOT NULL THEN 3
        WHEN m4 IS NOT NULL THEN 4
        WHEN m5 IS NOT NULL THEN 5
    END AS imputation_level
FROM attributed_deals d
LEFT JOIN level_1 USING (deal_kind, deal_year, target_country, investment_type)
LEFT JOIN level_2 USING (deal_kind, deal_year, target_country)
LEFT JOIN level_3 USING (deal_kind, deal_year, investment_type)
LEFT JOIN level_4 USING (deal_kind, target_country, investment_type)
LEFT JOIN level_5 USING (deal_kind, deal_year)
