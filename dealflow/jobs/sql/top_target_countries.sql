-- Each source's ten most frequent target countries.
-- uses: venture_deals_a venture_deals_b
WITH codes AS (
    SELECT 'A' AS source_name, b_country AS code, country_code AS fallback FROM venture_deals_a
    UNION ALL
    SELECT 'B', nation_code, NULL FROM venture_deals_b
),
counted AS (
    SELECT
        source_name,
        coalesce(CASE code WHEN 'CH' THEN 'CHN' WHEN 'US' THEN 'USA' WHEN 'HK' THEN 'HKG' ELSE code END, fallback)
            AS target_country,
        count(*) AS row_count
    FROM codes
    GROUP BY ALL
)
SELECT
    source_name,
    row_number() OVER (PARTITION BY source_name ORDER BY row_count DESC, target_country)::INTEGER AS place,
    target_country,
    row_count
FROM counted
WHERE target_country IS NOT NULL
QUALIFY place <= 10
