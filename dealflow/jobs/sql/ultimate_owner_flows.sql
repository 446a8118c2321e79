-- Investments by the region of the investor, of its direct owner and of its topmost owner.
-- uses: ownership_chains
WITH shares AS (
    SELECT
        i.investor_uuid,
        r.amount / count(*) OVER (PARTITION BY i.round_uuid) AS share,
        list_transform(
            [o.country_code, coalesce(p.country_code, o.country_code), coalesce(c.top_country, o.country_code)],
            lambda country: CASE
                WHEN country = 'USA' THEN 'USA'
                WHEN country IN ('CHN', 'HKG') THEN 'China'
                WHEN country IS NULL OR country = 'UN' THEN 'Unknown'
                ELSE 'ROW'
            END
        ) AS regions
    FROM investments i
    JOIN (SELECT round_uuid, max(raised_amount_usd) AS amount FROM funding_rounds GROUP BY ALL) r USING (round_uuid)
    LEFT JOIN organizations o ON o.org_uuid = i.investor_uuid
    LEFT JOIN organizations p ON p.org_uuid = o.parent_uuid
    LEFT JOIN ownership_chains c ON c.org_uuid = o.org_uuid
)
SELECT
    regions[1] AS own_region, regions[2] AS parent_region, regions[3] AS ultimate_region,
    count(*) AS entries, count(DISTINCT investor_uuid) AS investors, coalesce(sum(share) / 1e6, 0) AS disclosed_sum
FROM shares
GROUP BY ALL
