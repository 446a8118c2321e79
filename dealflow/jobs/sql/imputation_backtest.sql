-- The errors made when each known amount is estimated from the other fold.
WITH cases AS (
    SELECT DISTINCT
        round_uuid, year(announced_on) AS deal_year, country_code, investment_type, raised_amount_usd AS amount,
        right(round_uuid, 1) BETWEEN '0' AND '7' AS fold
    FROM funding_rounds
    WHERE raised_amount_usd > 0
),
level_1 AS (
    SELECT NOT fold AS fold, deal_year, country_code, investment_type, median(DISTINCT amount) AS m1
    FROM cases GROUP BY ALL
),
level_2 AS (
    SELECT NOT fold AS fold, deal_year, country_code, median(DISTINCT amount) AS m2 FROM cases GROUP BY ALL
),
level_3 AS (
    SELECT NOT fold AS fold, deal_year, investment_type, median(DISTINCT amount) AS m3 FROM cases GROUP BY ALL
),
level_4 AS (
    SELECT NOT fold AS fold, country_code, investment_type, median(DISTINCT amount) AS m4 FROM cases GROUP BY ALL
),
level_5 AS (
    SELECT NOT fold AS fold, deal_year, median(DISTINCT amount) AS m5 FROM cases GROUP BY ALL
),
estimated AS (
    SELECT
        amount,
        coalesce(m1, m2, m3, m4, m5) AS estimate,
        list_position([m1, m2, m3, m4, m5], estimate)::INTEGER AS imputation_level
    FROM cases
    LEFT JOIN level_1 USING (fold, deal_year, country_code, investment_type)
    LEFT JOIN level_2 USING (fold, deal_year, country_code)
    LEFT JOIN level_3 USING (fold, deal_year, investment_type)
    LEFT JOIN level_4 USING (fold, country_code, investment_type)
    LEFT JOIN level_5 USING (fold, deal_year)
)
SELECT
    imputation_level, count(*) AS cases, sum(amount) AS actual_usd, sum(estimate) AS estimated_usd,
    avg(abs(ln(estimate / amount))) AS mean_log_error
FROM estimated
WHERE estimate IS NOT NULL
GROUP BY imputation_level
