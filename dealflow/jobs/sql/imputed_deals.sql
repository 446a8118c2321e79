-- Each attributed deal's disclosed or estimated value.
-- uses: estimated_deals
SELECT
    deal_kind, deal_uuid, investor_uuid, deal_year, target_country, investment_type,
    round_total, investor_count, disclosed_value, estimated_value, imputation_level
FROM estimated_deals
