-- Disclosed money by the investor's country and year.
PIVOT (
    WITH kept AS (
        SELECT * FROM masked_deals WHERE investor_country IS NOT NULL
    ),
    grid AS (
        SELECT *, unnest((SELECT list(DISTINCT deal_year) FROM kept)) AS deal_year
        FROM (SELECT DISTINCT investor_country FROM kept)
    )
    SELECT
        investor_country,
        deal_year AS heading,
        coalesce(sum(disclosed_value), 0) AS value
    FROM grid
    LEFT JOIN kept USING (investor_country, deal_year)
    GROUP BY ALL
)
ON heading USING first(value)
