-- Money, companies and rounds of the overlap by region, source and year.
-- uses: overlap_deals
SELECT
    target_region, source_name, deal_year,
    coalesce(sum(disclosed_value), 0) AS disclosed_sum,
    count(DISTINCT coalesce(profile_url, registry_id::VARCHAR)) AS companies,
    count(DISTINCT round_key) AS rounds
FROM (
    SELECT target_region, source_name, unnest((SELECT list(DISTINCT deal_year) FROM overlap_deals)) AS deal_year
    FROM (SELECT DISTINCT target_region, source_name FROM overlap_deals)
)
LEFT JOIN overlap_deals USING (target_region, source_name, deal_year)
GROUP BY ALL
