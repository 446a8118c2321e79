-- Source A's rounds and purchases in millions, attributed to countries, owners and regions.
-- uses: venture_deals_a acquisitions_a
WITH stacked AS (
    SELECT *, 'VC' AS deal_kind, round_uuid AS deal_uuid FROM venture_deals_a
    UNION ALL BY NAME
    SELECT
        *, 'MA' AS deal_kind, acquisition_uuid AS deal_uuid,
        price_usd AS raised_amount_usd, price_usd AS share_usd, 1 AS investor_count
    FROM acquisitions_a
),
placed AS (
    SELECT
        * REPLACE (
            coalesce(parent_name, investor_name) AS investor_name,
            coalesce(parent_country, investor_country) AS investor_country
        ),
        coalesce(
            CASE b_country WHEN 'CH' THEN 'CHN' WHEN 'US' THEN 'USA' WHEN 'HK' THEN 'HKG' ELSE b_country END,
            country_code
        ) AS target_country
    FROM stacked
),
flagged AS (
    SELECT *, CASE WHEN investor_country IN ('CHN', 'HKG') THEN 1 ELSE 0 END AS own_flag FROM placed
)
SELECT
    deal_kind, deal_uuid, deal_year, investment_type, org_uuid, org_name, profile_url, company_id, province,
    target_country,
    CASE
        WHEN target_country = 'USA' THEN 'USA'
        WHEN target_country IN ('CHN', 'HKG') THEN 'China'
        WHEN target_country IS NULL THEN 'Unknown'
        ELSE 'ROW'
    END AS target_region,
    investor_uuid, investor_name, investor_country, investor_province,
    CASE
        WHEN investor_country = 'USA' THEN 'USA'
        WHEN investor_country IN ('CHN', 'HKG') THEN 'China'
        WHEN investor_country IS NULL OR investor_country = 'UN' THEN 'Unknown'
        ELSE 'ROW'
    END AS investor_region,
    CASE deal_kind
        WHEN 'VC' THEN max(own_flag) OVER (PARTITION BY deal_kind, deal_uuid)
        ELSE own_flag
    END AS focus_flag,
    raised_amount_usd / 1e6 AS round_total,
    investor_count,
    share_usd / 1e6 AS disclosed_value
FROM flagged
