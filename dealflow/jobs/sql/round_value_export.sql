-- Each venture round's distinct per-investor amounts.
SELECT DISTINCT deal_id, disclosed_value FROM masked_deals WHERE deal_kind = 'VC'
