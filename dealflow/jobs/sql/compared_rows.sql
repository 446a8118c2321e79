-- Both sources' deals of source B's topic companies, in millions, before equal rows are merged.
-- uses: attributed_deals topic_companies_b venture_deals_b acquisitions_b matched_companies
WITH deals_b AS (
    SELECT
        'VC' AS deal_kind,
        company_id || ':' || deal_year || ':' || coalesce(round(round_total * 1000)::HUGEINT::VARCHAR, 'NULL')
            AS round_key,
        deal_year, profile_url, company_id, registry_id, company_name, nation_code, firm_name, round_total, firm_share
    FROM venture_deals_b
    WHERE company_id IN (SELECT company_id FROM topic_companies_b)
    UNION ALL
    SELECT
        'MA', master_deal_no::VARCHAR, deal_year, a_url, b_company_id, registry_id, company_name, nation_code,
        NULL, deal_value, deal_value
    FROM acquisitions_b
    JOIN matched_companies ON b_registry_id = registry_id
),
placed_b AS (
    SELECT
        *,
        CASE nation_code WHEN 'CH' THEN 'CHN' WHEN 'US' THEN 'USA' WHEN 'HK' THEN 'HKG' ELSE nation_code END
            AS target_country
    FROM deals_b
)
SELECT
    'A' AS source_name, deal_kind, deal_uuid AS round_key, deal_year, profile_url, company_id,
    NULL::BIGINT AS registry_id, org_name AS target_name, target_country, target_region,
    investor_name, investor_country, round_total, disclosed_value, investor_region
FROM attributed_deals
WHERE deal_year >= 2013 AND profile_url IN (SELECT profile_url FROM topic_companies_b)
UNION ALL
SELECT
    'B', deal_kind, round_key, deal_year, profile_url, company_id, registry_id, company_name, target_country,
    CASE
        WHEN target_country = 'USA' THEN 'USA'
        WHEN target_country IN ('CHN', 'HKG') THEN 'China'
        WHEN target_country IS NULL THEN 'Unknown'
        ELSE 'ROW'
    END,
    firm_name, NULL, round_total / 1000, firm_share / 1000, NULL
FROM placed_b
