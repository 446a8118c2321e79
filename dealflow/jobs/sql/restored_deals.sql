-- What the masked release decodes to: the deal table without its names, for which no dictionary is kept.
-- uses: investment_fact
SELECT * EXCLUDE (target_name, investor_name) FROM investment_fact
