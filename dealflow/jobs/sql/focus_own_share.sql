-- The value of the deals that focus investors joined, and their own part of it.
SELECT
    target_region, deal_year,
    coalesce(sum(estimated_value), 0) AS total_sum,
    coalesce(sum(estimated_value) FILTER (focus_flag = 1), 0) AS involved_sum,
    coalesce(sum(estimated_value) FILTER (focus_flag = 1 AND investor_country IN ('CHN', 'HKG')), 0) AS own_sum,
    count(DISTINCT deal_id) FILTER (focus_flag = 1) AS involved_deals,
    involved_sum / nullif(total_sum, 0) AS involved_ratio,
    own_sum / nullif(total_sum, 0) AS own_ratio
FROM masked_deals
GROUP BY target_region, deal_year
