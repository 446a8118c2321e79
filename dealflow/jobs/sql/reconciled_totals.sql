-- Each company's yearly sum of distinct round totals in source A beside that in source B.
-- uses: overlap_deals
WITH totals AS (
    SELECT
        source_name, profile_url, deal_year, company_id,
        sum(DISTINCT coalesce(round_total, 0)::DECIMAL(38, 12))::DOUBLE AS total
    FROM overlap_deals
    WHERE profile_url IS NOT NULL AND company_id IS NOT NULL
    GROUP BY ALL
)
SELECT
    profile_url, deal_year, a.company_id AS a_company_id, b.company_id AS b_company_id,
    a.total AS a_total, b.total AS b_total
FROM (SELECT * FROM totals WHERE source_name = 'A') a
FULL JOIN (SELECT * FROM totals WHERE source_name = 'B') b USING (profile_url, deal_year)
WHERE a.total > 0 OR b.total > 0
