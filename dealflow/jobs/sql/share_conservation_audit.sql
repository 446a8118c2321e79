-- Rounds whose shares miss the amount raised by more than a dollar.
-- uses: venture_deals_a
SELECT
    round_uuid,
    count(*) AS row_count,
    count(DISTINCT investor_uuid) AS investors,
    count(DISTINCT raised_amount_usd) AS amounts,
    count(DISTINCT company_id) AS linked_companies,
    max(raised_amount_usd) AS round_usd,
    sum(share_usd) AS allocated_usd,
    CASE WHEN allocated_usd > round_usd THEN 'over' ELSE 'under' END AS verdict
FROM venture_deals_a
WHERE raised_amount_usd IS NOT NULL
GROUP BY round_uuid
HAVING abs(allocated_usd - round_usd) > 1
