-- Each URL, organization and deal of the deal table, with the number of fields that hold it.
-- uses: investment_fact
SELECT domain_name, original, count(*) AS uses
FROM (
    SELECT
        unnest(['url', 'id', 'id', 'deal']) AS domain_name,
        unnest([company_url, target_id, investor_id, deal_id]) AS original
    FROM investment_fact
)
WHERE original IS NOT NULL
GROUP BY ALL
