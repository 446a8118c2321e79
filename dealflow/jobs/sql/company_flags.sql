-- Each US company's disclosed money, and whether it had a focus or an unknown investor.
SELECT
    company_url,
    bool_or(focus_flag = 1)::INTEGER AS has_focus,
    bool_or(investor_country IS NULL)::INTEGER AS has_unknown,
    coalesce(sum(disclosed_value), 0) AS disclosed_sum
FROM masked_deals
WHERE target_region = 'USA'
GROUP BY company_url
