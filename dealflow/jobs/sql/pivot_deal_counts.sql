-- Distinct deals by the target's country and year.
PIVOT (
    WITH kept AS (
        SELECT * FROM masked_deals WHERE target_country IS NOT NULL
    ),
    grid AS (
        SELECT *, unnest((SELECT list(DISTINCT deal_year) FROM kept)) AS deal_year
        FROM (SELECT DISTINCT target_country FROM kept)
    )
    SELECT
        target_country,
        deal_year AS heading,
        count(DISTINCT deal_id) AS value
    FROM grid
    LEFT JOIN kept USING (target_country, deal_year)
    GROUP BY ALL
)
ON heading USING first(value)
