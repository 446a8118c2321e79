-- The cells of all 40 tables over "reported_deals", each table aggregated on its own.
-- uses: report_catalogue
WITH in_sets AS (
    SELECT *, unnest(['main', 'application', CASE WHEN disclosed_value > 100 THEN 'large' END]) AS report_set
    FROM reported_deals
),
observed AS (
    SELECT
        report_set, report_name, target_region,
        CASE WHEN 'focus_flag' IN factors THEN focus_flag END AS focus_flag,
        CASE WHEN 'deal_kind' IN factors THEN deal_kind END AS deal_kind,
        CASE WHEN 'application_code' IN factors THEN application_code END AS application_code,
        CASE WHEN 'security_flag' IN factors THEN
            CASE WHEN application_code IN (1, 3, 4, 7, 8, 11, 15, 16, 17) THEN 1 ELSE 0 END
        END AS security_flag,
        deal_year,
        CASE any_value(measure)
            WHEN 'disclosed_sum' THEN coalesce(sum(disclosed_value), 0)
            WHEN 'estimated_sum' THEN coalesce(sum(estimated_value), 0)
            WHEN 'deals' THEN count(DISTINCT deal_id)
            WHEN 'disclosed_mean' THEN avg(disclosed_value)
        END AS cell_value
    FROM in_sets
    JOIN report_catalogue USING (report_set)
    WHERE application_code IS NOT NULL OR 'application_code' NOT IN factors
    GROUP BY 1, 2, 3, 4, 5, 6, 7, 8
)
SELECT
    report_set, report_name, target_region, focus_flag, deal_kind, application_code, security_flag, y.deal_year,
    CASE
        WHEN bool_or(o.deal_year = y.deal_year) THEN max(cell_value) FILTER (o.deal_year = y.deal_year)
        ELSE 0
    END AS cell_value
FROM observed o
JOIN (SELECT DISTINCT report_set, report_name, deal_year FROM observed) y USING (report_set, report_name)
GROUP BY 1, 2, 3, 4, 5, 6, 7, 8
