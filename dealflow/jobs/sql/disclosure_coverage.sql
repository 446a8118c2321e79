-- All and undisclosed rows and deals, by kind and overall.
SELECT
    coalesce(deal_kind, 'ALL') AS deal_kind,
    count(*) AS row_count,
    count(*) FILTER (disclosed_value IS NULL) AS undisclosed_rows,
    count(DISTINCT deal_id) AS deals,
    count(DISTINCT deal_id) FILTER (disclosed_value IS NULL) AS undisclosed_deals,
    undisclosed_rows / nullif(row_count, 0) AS undisclosed_ratio
FROM masked_deals
GROUP BY ROLLUP (masked_deals.deal_kind)
