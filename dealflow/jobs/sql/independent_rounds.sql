-- Source A's distinct equity rounds up to the year of the company's first purchase.
-- uses: venture_deals_a exit_years
SELECT DISTINCT round_uuid, org_uuid, deal_year, investment_type, raised_amount_usd
FROM venture_deals_a
LEFT JOIN exit_years USING (org_uuid)
WHERE exit_year IS NULL OR deal_year <= exit_year
