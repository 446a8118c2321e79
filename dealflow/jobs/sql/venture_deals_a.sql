-- Source A's equity rounds of never-listed companies, split among their investors.
-- uses: venture_stage_rounds
WITH entries AS (
    SELECT
        r.round_uuid,
        i.investor_uuid AS own_uuid,
        i.investor_name,
        count(*) OVER (PARTITION BY r.round_uuid) AS investor_count,
        coalesce(
            i.investor_uuid,
            'NULL:' || r.round_uuid || ':'
                || row_number() OVER (PARTITION BY r.round_uuid, i.investor_uuid ORDER BY i.investor_name NULLS LAST)
        ) AS investor_uuid
    FROM (SELECT DISTINCT round_uuid FROM funding_rounds) r
    LEFT JOIN investments i ON i.round_uuid = r.round_uuid
)
SELECT DISTINCT
    r.round_uuid || ':' || e.investor_uuid AS investment_uid,
    r.round_uuid, e.investor_uuid, r.deal_year, r.announced_on, r.investment_type,
    r.org_uuid, r.org_name, r.country_code, target.province, target.profile_url,
    r.raised_amount_usd, r.post_money_valuation_usd,
    e.investor_count, r.raised_amount_usd / e.investor_count AS share_usd,
    e.investor_name, investor.country_code AS investor_country, investor.province AS investor_province,
    parent.org_name AS parent_name, parent.country_code AS parent_country,
    x.company_id, x.registry_id, b.nation_code AS b_country
FROM venture_stage_rounds r
JOIN entries e ON e.round_uuid = r.round_uuid
LEFT JOIN organizations target ON target.org_uuid = r.org_uuid
LEFT JOIN organizations investor ON investor.org_uuid = e.own_uuid
LEFT JOIN organizations parent ON parent.org_uuid = investor.parent_uuid
LEFT JOIN crosswalk x ON x.profile_url = target.profile_url AND x.company_id IS NOT NULL
LEFT JOIN b_companies b ON b.company_id = x.company_id
WHERE NOT EXISTS (SELECT 1 FROM ipos i WHERE i.org_uuid = r.org_uuid)
