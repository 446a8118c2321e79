-- Rounds and disclosed money by month and region, each round by its newest row.
WITH newest AS (
    SELECT *
    FROM funding_rounds
    QUALIFY row_number() OVER (
        PARTITION BY round_uuid
        ORDER BY
            updated_at DESC, raised_amount_usd DESC NULLS LAST, announced_on DESC NULLS LAST,
            country_code DESC NULLS LAST
    ) = 1
)
SELECT
    date_trunc('month', announced_on)::DATE AS deal_month,
    CASE
        WHEN country_code = 'USA' THEN 'USA'
        WHEN country_code IN ('CHN', 'HKG') THEN 'China'
        WHEN country_code IS NULL THEN 'Unknown'
        ELSE 'ROW'
    END AS target_region,
    count(*) AS rounds,
    count(*) FILTER (raised_amount_usd IS NULL) AS undisclosed_rounds,
    coalesce(sum(raised_amount_usd) / 1e6, 0) AS disclosed_sum
FROM newest
WHERE announced_on IS NOT NULL
GROUP BY ALL
