-- Estimated money by region and field, under deal kind and focus flag.
PIVOT (
    WITH kept AS (
        SELECT * FROM masked_deals WHERE application_code IS NOT NULL
    ),
    grid AS (
        SELECT *, unnest((SELECT list(DISTINCT focus_flag) FROM kept)) AS focus_flag
        FROM (SELECT DISTINCT target_region, application_code, deal_kind FROM kept)
    )
    SELECT
        target_region, application_code,
        deal_kind || '_' || focus_flag AS heading,
        coalesce(sum(estimated_value), 0) AS value
    FROM grid
    LEFT JOIN kept USING (target_region, application_code, deal_kind, focus_flag)
    GROUP BY ALL
)
ON heading USING first(value)
