-- Source B's rounds from before some purchase of the company, or of companies never bought.
-- uses: venture_deals_b acquisitions_b
WITH kept AS (
    SELECT
        v.*,
        CASE nation_code WHEN 'CH' THEN 'CHN' WHEN 'US' THEN 'USA' WHEN 'HK' THEN 'HKG' ELSE nation_code END
            AS target_country,
        CASE firm_nation WHEN 'CH' THEN 'CHN' WHEN 'US' THEN 'USA' WHEN 'HK' THEN 'HKG' ELSE firm_nation END
            AS investor_country
    FROM venture_deals_b v
    LEFT JOIN acquisitions_b a ON a.registry_id = v.registry_id
    WHERE a.registry_id IS NULL OR v.deal_year < a.deal_year
)
SELECT DISTINCT
    deal_key, deal_year, company_id, registry_id, profile_url, round_total, firm_share,
    target_country,
    CASE
        WHEN target_country = 'USA' THEN 'USA'
        WHEN target_country IN ('CHN', 'HKG') THEN 'China'
        WHEN target_country IS NULL THEN 'Unknown'
        ELSE 'ROW'
    END AS target_region,
    investor_country,
    CASE
        WHEN investor_country = 'USA' THEN 'USA'
        WHEN investor_country IN ('CHN', 'HKG') THEN 'China'
        WHEN investor_country IS NULL OR investor_country = 'UN' THEN 'Unknown'
        ELSE 'ROW'
    END AS investor_region
FROM kept
