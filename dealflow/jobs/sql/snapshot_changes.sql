-- The rounds added or revised since the start of 2020.
WITH snapshots AS (
    SELECT * FROM (
        SELECT 'old' AS snapshot, * FROM funding_rounds WHERE updated_at < TIMESTAMPTZ '2020-01-01 00:00:00+00'
        UNION ALL
        SELECT 'new', * FROM funding_rounds
    )
    QUALIFY row_number() OVER (
        PARTITION BY snapshot, round_uuid
        ORDER BY
            updated_at DESC, raised_amount_usd DESC NULLS LAST, announced_on DESC NULLS LAST,
            investment_type DESC NULLS LAST
    ) = 1
)
SELECT
    n.round_uuid,
    CASE WHEN o.round_uuid IS NULL THEN 'added' ELSE 'revised' END AS change_kind,
    o.raised_amount_usd AS old_amount_usd, n.raised_amount_usd AS new_amount_usd,
    o.announced_on AS old_announced_on, n.announced_on AS new_announced_on,
    o.investment_type AS old_type, n.investment_type AS new_type,
    coalesce(n.announced_on < DATE '2020-01-01', false) AS backdated
FROM snapshots n
LEFT JOIN snapshots o ON o.round_uuid = n.round_uuid AND o.snapshot = 'old'
WHERE n.snapshot = 'new'
    AND (
        o.round_uuid IS NULL
        OR o.raised_amount_usd IS DISTINCT FROM n.raised_amount_usd
        OR o.announced_on IS DISTINCT FROM n.announced_on
        OR o.investment_type IS DISTINCT FROM n.investment_type
    )
