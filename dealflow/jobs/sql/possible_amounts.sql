-- The rows of the deal table, each imputed one with its median group and the distinct amounts in that group.
-- uses: estimated_deals exit_years company_universe
WITH grouped AS (
    SELECT *, [
        '1 ' || deal_year || ' ' || target_country || ' ' || investment_type,
        '2 ' || deal_year || ' ' || target_country,
        '3 ' || deal_year || ' ' || investment_type,
        '4 ' || target_country || ' ' || investment_type,
        '5 ' || deal_year
    ] AS median_groups
    FROM estimated_deals
),
known AS (
    SELECT deal_kind, median_group, list(DISTINCT round_total) AS amounts
    FROM (SELECT *, unnest(median_groups) AS median_group FROM grouped)
    WHERE round_total IS NOT NULL
    GROUP BY ALL
)
SELECT
    target_region, d.deal_kind, deal_year, deal_uuid, investor_count, disclosed_value, estimated_value,
    median_group, amounts
FROM grouped d
JOIN company_universe u ON u.profile_url = d.profile_url
LEFT JOIN exit_years e ON e.org_uuid = d.org_uuid
LEFT JOIN known k ON k.deal_kind = d.deal_kind AND k.median_group = median_groups[imputation_level]
WHERE deal_year BETWEEN 2015 AND 2019 AND (d.deal_kind = 'MA' OR exit_year IS NULL OR deal_year <= exit_year)
