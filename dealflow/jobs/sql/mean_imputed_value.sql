-- The mean estimate of undisclosed rows for US and Chinese targets.
SELECT target_region, deal_kind, count(deal_id) AS undisclosed_rows, avg(estimated_value) AS mean_estimate
FROM (VALUES ('USA', 'VC'), ('USA', 'MA'), ('China', 'VC'), ('China', 'MA')) lines (target_region, deal_kind)
LEFT JOIN (SELECT * FROM masked_deals WHERE disclosed_value IS NULL) USING (target_region, deal_kind)
GROUP BY ALL
