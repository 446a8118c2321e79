-- The deal table: one row per deal, investor and application code.
-- uses: estimated_deals exit_years company_universe
SELECT
    CASE deal_kind WHEN 'VC' THEN deal_uuid ELSE d.org_uuid || ':' || deal_year END AS deal_id,
    deal_year, deal_kind, investment_type AS stage, d.profile_url AS company_url,
    d.org_uuid AS target_id, org_name AS target_name, target_country, province AS target_province, target_region,
    investor_uuid AS investor_id, investor_name, investor_country, investor_province, investor_region,
    disclosed_value, estimated_value,
    CASE deal_kind WHEN 'MA' THEN disclosed_value END AS target_valuation,
    focus_flag, application_code
FROM estimated_deals d
JOIN company_universe u ON u.profile_url = d.profile_url
LEFT JOIN exit_years e ON e.org_uuid = d.org_uuid
WHERE deal_year BETWEEN 2015 AND 2019 AND (deal_kind = 'MA' OR exit_year IS NULL OR deal_year <= exit_year)
