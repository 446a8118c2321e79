-- Linked pairs by the country that each source gives.
WITH linked AS (
    SELECT DISTINCT
        o.org_uuid, b.company_id, o.country_code AS a_country,
        CASE nation_code WHEN 'CH' THEN 'CHN' WHEN 'US' THEN 'USA' WHEN 'HK' THEN 'HKG' ELSE nation_code END
            AS b_country
    FROM crosswalk x
    JOIN organizations o ON o.profile_url = x.profile_url
    JOIN b_companies b ON b.company_id = x.company_id
)
SELECT
    a_country, b_country, count(*) AS pairs,
    CASE
        WHEN a_country = 'USA' THEN 'USA'
        WHEN a_country IN ('CHN', 'HKG') THEN 'China'
        WHEN a_country IS NULL THEN 'Unknown'
        ELSE 'ROW'
    END AS region_before,
    CASE
        WHEN coalesce(b_country, a_country) = 'USA' THEN 'USA'
        WHEN coalesce(b_country, a_country) IN ('CHN', 'HKG') THEN 'China'
        WHEN coalesce(b_country, a_country) IS NULL THEN 'Unknown'
        ELSE 'ROW'
    END AS region_after
FROM linked
GROUP BY a_country, b_country
