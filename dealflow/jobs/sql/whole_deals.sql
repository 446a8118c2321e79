-- Source A's distinct rounds and purchases in millions, with their final country.
-- uses: attributed_deals
SELECT DISTINCT deal_kind, deal_uuid, deal_year, investment_type, org_uuid, target_country, round_total
FROM attributed_deals
