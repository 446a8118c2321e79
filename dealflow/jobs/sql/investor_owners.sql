-- Each identified investor, per spelling, with the name, country and region credited for it.
WITH credited AS (
    SELECT DISTINCT
        i.investor_uuid,
        i.investor_name AS recorded_name,
        coalesce(parent.org_name, i.investor_name) AS investor_name,
        coalesce(parent.country_code, own.country_code) AS investor_country
    FROM investments i
    LEFT JOIN organizations own ON own.org_uuid = i.investor_uuid
    LEFT JOIN organizations parent ON parent.org_uuid = own.parent_uuid
    WHERE i.investor_uuid IS NOT NULL
)
SELECT
    *,
    CASE
        WHEN investor_country = 'USA' THEN 'USA'
        WHEN investor_country IN ('CHN', 'HKG') THEN 'China'
        WHEN investor_country IS NULL OR investor_country = 'UN' THEN 'Unknown'
        ELSE 'ROW'
    END AS investor_region
FROM credited
