-- US companies and deals by kind, focus flag and unknown investor.
WITH kept AS (
    SELECT *, (investor_country IS NULL)::INTEGER AS unknown_investor FROM masked_deals WHERE target_region = 'USA'
),
grid AS (
    SELECT *, unnest((SELECT list(DISTINCT unknown_investor) FROM kept)) AS unknown_investor
    FROM (SELECT DISTINCT deal_kind, focus_flag FROM kept)
)
SELECT
    deal_kind, focus_flag, unknown_investor,
    count(DISTINCT company_url) AS companies,
    count(DISTINCT deal_id) AS deals
FROM grid
LEFT JOIN kept USING (deal_kind, focus_flag, unknown_investor)
GROUP BY deal_kind, focus_flag, unknown_investor
