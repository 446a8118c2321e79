-- Each bought company's first price and the money it raised before and after.
WITH exits AS (
    SELECT acquiree_uuid AS org_uuid, year(acquired_on)::INTEGER AS exit_year, price_usd
    FROM acquisitions
    WHERE acquiree_uuid IS NOT NULL AND acquired_on IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY acquiree_uuid ORDER BY acquired_on, price_usd DESC NULLS LAST) = 1
),
rounds AS (
    SELECT org_uuid, year(min(announced_on)) AS deal_year, max(raised_amount_usd) AS amount
    FROM funding_rounds
    WHERE announced_on IS NOT NULL
    GROUP BY org_uuid, round_uuid
)
SELECT
    org_uuid, exit_year, price_usd,
    count(*) FILTER (deal_year <= exit_year) AS rounds_before,
    coalesce(sum(amount) FILTER (deal_year <= exit_year), 0) AS raised_before_usd,
    count(*) FILTER (deal_year > exit_year) AS rounds_after,
    coalesce(sum(amount) FILTER (deal_year > exit_year), 0) AS raised_after_usd,
    price_usd / nullif(raised_before_usd, 0) AS price_multiple
FROM exits
LEFT JOIN rounds USING (org_uuid)
GROUP BY org_uuid, exit_year, price_usd
