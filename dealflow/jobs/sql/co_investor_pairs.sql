-- Investors with two or more rounds in common, found by trying every pair of every round.
WITH entries AS (
    SELECT DISTINCT round_uuid, investor_uuid FROM investments
),
pairs AS (
    SELECT a.investor_uuid AS first_investor, b.investor_uuid AS second_investor, count(*) AS shared_rounds
    FROM entries a
    JOIN entries b ON b.round_uuid = a.round_uuid AND a.investor_uuid < b.investor_uuid
    GROUP BY ALL
    HAVING count(*) >= 2
)
SELECT
    p.*, a.country_code AS first_country, b.country_code AS second_country,
    coalesce(
        (a.country_code = 'USA' AND b.country_code IN ('CHN', 'HKG'))
            OR (b.country_code = 'USA' AND a.country_code IN ('CHN', 'HKG')),
        false
    ) AS china_us_pair
FROM pairs p
LEFT JOIN organizations a ON a.org_uuid = first_investor
LEFT JOIN organizations b ON b.org_uuid = second_investor
