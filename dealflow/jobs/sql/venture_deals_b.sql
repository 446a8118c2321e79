-- Source B's rounds from 2013, split among their firms.
WITH accounts AS (
    SELECT deal_no, round_num, company_id, disb_year, round_total, round_total / count(*) AS firm_share
    FROM b_round_details
    GROUP BY deal_no, round_num, company_id, disb_year, round_total
)
SELECT DISTINCT
    a.deal_no || '_' || a.round_num || '_' || coalesce(f.firm_id::VARCHAR, 'NULL') AS deal_key,
    a.deal_no, a.round_num, a.disb_year AS deal_year, a.round_total, a.firm_share,
    f.firm_id, f.firm_name, f.firm_nation,
    b.company_id, b.registry_id, b.company_name, b.nation_code, x.profile_url
FROM accounts a
JOIN b_round_details f ON f.deal_no = a.deal_no AND f.round_num = a.round_num
LEFT JOIN b_companies b ON b.company_id = a.company_id AND b.pubstatus <> 'P'
LEFT JOIN crosswalk x ON x.company_id = b.company_id AND x.profile_url IS NOT NULL
WHERE a.disb_year >= 2013
