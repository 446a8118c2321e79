-- The median distinct amount of every group of the five levels.
-- uses: level_amounts
SELECT
    group_level, deal_year, country_code, investment_type,
    count(*) AS distinct_amounts, median(raised_amount_usd) AS median_usd
FROM level_amounts
GROUP BY ALL
