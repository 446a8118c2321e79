-- Each investor's share of a round's newest amount.
WITH amounts AS (
    SELECT round_uuid, raised_amount_usd
    FROM funding_rounds
    QUALIFY row_number() OVER (PARTITION BY round_uuid ORDER BY updated_at DESC, raised_amount_usd DESC NULLS LAST) = 1
),
counted AS (
    SELECT round_uuid, investor_uuid, raised_amount_usd, count(*) AS entries
    FROM amounts LEFT JOIN investments USING (round_uuid)
    GROUP BY ALL
)
SELECT
    round_uuid, investor_uuid, entries,
    (sum(entries) OVER (PARTITION BY round_uuid))::BIGINT AS investor_count,
    raised_amount_usd * entries / investor_count AS share_usd
FROM counted
