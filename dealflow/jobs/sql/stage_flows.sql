-- US venture deals by stage and year, split by focus flag and by unknown investor.
WITH kept AS (
    SELECT
        *,
        unnest(['focus', 'unknown_investor']) AS flag_name,
        unnest([focus_flag, (investor_country IS NULL)::INTEGER]) AS flag_value
    FROM masked_deals
    WHERE deal_kind = 'VC' AND target_region = 'USA' AND stage IS NOT NULL
),
grid AS (
    SELECT *, unnest((SELECT list(DISTINCT deal_year) FROM kept)) AS deal_year
    FROM (SELECT DISTINCT flag_name, stage, flag_value FROM kept)
)
SELECT
    flag_name, stage, flag_value, deal_year,
    count(DISTINCT deal_id) AS deals,
    coalesce(sum(estimated_value), 0) AS estimated_sum,
    coalesce(sum(disclosed_value), 0) AS disclosed_sum
FROM grid
LEFT JOIN kept USING (flag_name, stage, flag_value, deal_year)
GROUP BY flag_name, stage, flag_value, deal_year
