-- The mean disclosed share by stage and year.
PIVOT (
    WITH kept AS (
        SELECT * FROM masked_deals WHERE stage IS NOT NULL
    ),
    grid AS (
        SELECT *, unnest((SELECT list(DISTINCT deal_year) FROM kept)) AS deal_year
        FROM (SELECT DISTINCT stage FROM kept)
    )
    SELECT
        stage,
        deal_year AS heading,
        CASE count(deal_id) WHEN 0 THEN 0 ELSE avg(disclosed_value) END AS value
    FROM grid
    LEFT JOIN kept USING (stage, deal_year)
    GROUP BY ALL
)
ON heading USING first(value)
