-- Rows loaded, estimated, dropped and left without a place at each step.
-- uses: estimated_deals exit_years topic_companies_a venture_deals_b acquisitions_b investment_fact
WITH venture AS (
    SELECT d.*, exit_year IS NOT NULL AND (deal_year IS NULL OR deal_year > exit_year) AS censored
    FROM estimated_deals d
    LEFT JOIN exit_years USING (org_uuid)
    WHERE deal_kind = 'VC'
)
SELECT 'venture_rows' AS metric, count(*) AS row_count FROM venture_deals_a
UNION ALL SELECT 'purchase_rows', count(*) FROM acquisitions_a
UNION ALL SELECT 'company_rows', count(*) FROM topic_companies_a
UNION ALL SELECT 'venture_undisclosed', count(*) FROM venture WHERE disclosed_value IS NULL
UNION ALL SELECT 'venture_unestimated', count(*) FROM venture WHERE estimated_value IS NULL
UNION ALL SELECT 'censored_a', count(*) FROM venture WHERE censored
UNION ALL SELECT 'kept_undisclosed', count(*) FROM venture WHERE NOT censored AND disclosed_value IS NULL
UNION ALL SELECT 'purchase_undisclosed', count(*) FROM acquisitions_a WHERE price_usd IS NULL
UNION ALL SELECT 'censored_b', count(*) FROM venture_deals_b v
    WHERE v.deal_year >= (SELECT max(a.deal_year) FROM acquisitions_b a WHERE a.registry_id = v.registry_id)
UNION ALL SELECT 'fact_rows', count(*) FROM investment_fact
UNION ALL SELECT 'no_investor_country', count(*) FROM investment_fact WHERE investor_country IS NULL
UNION ALL SELECT 'no_target_country', count(*) FROM investment_fact WHERE target_country IS NULL
UNION ALL SELECT 'no_focus_flag', count(*) FROM investment_fact WHERE focus_flag IS NULL
