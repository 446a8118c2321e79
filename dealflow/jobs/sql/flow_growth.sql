-- Each region's money per application code with its growth, running total and world share.
-- uses: application_flows
SELECT
    f.*,
    f.estimated_sum / nullif(previous.estimated_sum, 0) AS growth_factor,
    sum(f.estimated_sum) OVER (PARTITION BY f.target_region, f.application_code ORDER BY f.deal_year) AS running_sum,
    f.estimated_sum / nullif(sum(f.estimated_sum) OVER (PARTITION BY f.application_code, f.deal_year), 0) AS world_share
FROM application_flows f
LEFT JOIN application_flows previous
    ON previous.target_region = f.target_region
    AND previous.application_code = f.application_code
    AND previous.deal_year = f.deal_year - 1
