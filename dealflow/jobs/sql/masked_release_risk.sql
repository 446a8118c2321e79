-- Per released company, the fewest companies that one of its rows could belong to.
-- uses: investment_fact attributed_deals
WITH counted AS (
    SELECT
        f.target_id, f.deal_id,
        count(DISTINCT d.org_uuid) AS by_place,
        count(DISTINCT d.org_uuid) FILTER (d.disclosed_value IS NOT DISTINCT FROM f.disclosed_value) AS by_amount
    FROM (SELECT *, row_number() OVER () AS row_no FROM investment_fact) f
    JOIN attributed_deals d
        ON d.deal_year = f.deal_year AND d.deal_kind = f.deal_kind
        AND d.investment_type IS NOT DISTINCT FROM f.stage
        AND d.target_country IS NOT DISTINCT FROM f.target_country
        AND d.province IS NOT DISTINCT FROM f.target_province
    GROUP BY f.row_no, f.target_id, f.deal_id
)
SELECT
    target_id,
    count(DISTINCT deal_id) AS deals,
    min(by_place) AS place_candidates,
    min(by_amount) AS amount_candidates,
    count(DISTINCT deal_id) FILTER (by_amount = 1) AS revealing_deals
FROM counted
GROUP BY target_id
