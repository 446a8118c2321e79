-- Rows and companies behind the vendor comparison, by region and in all.
-- uses: compared_rows
WITH placed AS (
    SELECT 'target' AS breakdown, target_region AS region_name, source_name, company_id FROM compared_rows
    UNION ALL
    SELECT 'investor', investor_region, source_name, company_id FROM compared_rows WHERE source_name = 'A'
    UNION ALL
    SELECT 'all', 'ALL', source_name, company_id FROM (SELECT 1) LEFT JOIN compared_rows ON true
)
SELECT
    breakdown, region_name,
    row_number() OVER (PARTITION BY breakdown ORDER BY count(source_name) DESC, region_name)::INTEGER AS place,
    count(source_name) AS row_count,
    count(*) FILTER (source_name = 'A') AS a_rows,
    count(*) FILTER (source_name = 'B') AS b_rows,
    count(DISTINCT company_id) AS companies
FROM placed
GROUP BY breakdown, region_name
