-- The four headline measures by region and deal kind, with one column per year.
WITH cells AS (
    SELECT
        target_region, deal_kind, deal_year,
        unnest(['deals', 'disclosed_mean', 'disclosed_sum', 'estimated_sum']) AS measure_name,
        unnest([
            count(DISTINCT deal_id), avg(disclosed_value),
            coalesce(sum(disclosed_value), 0), coalesce(sum(estimated_value), 0)
        ]) AS value
    FROM masked_deals
    WHERE deal_year BETWEEN 2015 AND 2019
    GROUP BY target_region, deal_kind, deal_year
)
SELECT
    row_number() OVER (ORDER BY measure_name, target_region, deal_kind)::INTEGER AS line_no,
    measure_name, target_region, deal_kind,
    CASE WHEN bool_or(deal_year = 2015) THEN max(value) FILTER (deal_year = 2015) ELSE 0 END AS y2015,
    CASE WHEN bool_or(deal_year = 2016) THEN max(value) FILTER (deal_year = 2016) ELSE 0 END AS y2016,
    CASE WHEN bool_or(deal_year = 2017) THEN max(value) FILTER (deal_year = 2017) ELSE 0 END AS y2017,
    CASE WHEN bool_or(deal_year = 2018) THEN max(value) FILTER (deal_year = 2018) ELSE 0 END AS y2018,
    CASE WHEN bool_or(deal_year = 2019) THEN max(value) FILTER (deal_year = 2019) ELSE 0 END AS y2019
FROM cells
GROUP BY measure_name, target_region, deal_kind
