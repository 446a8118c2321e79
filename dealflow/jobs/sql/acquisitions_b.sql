-- Source B's completed purchases of non-public companies from 2013.
SELECT DISTINCT
    m.master_deal_no, year(m.dateann)::INTEGER AS deal_year, m.deal_value, m.apublic, m.tpublic, m.tup,
    b.registry_id, b.company_id
FROM b_mergers m
JOIN b_companies b ON b.registry_id = m.target_registry_id
WHERE m.deal_status = 'Completed' AND m.tpublic <> 'Public' AND year(m.dateann) >= 2013
