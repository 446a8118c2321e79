-- The distinct amounts of equity rounds in every group of the five levels.
-- uses: venture_stage_rounds
SELECT * FROM (
    SELECT 1 AS group_level, deal_year, country_code, investment_type, raised_amount_usd
    FROM venture_stage_rounds WHERE deal_year IS NOT NULL AND country_code IS NOT NULL AND investment_type IS NOT NULL
    UNION BY NAME
    SELECT 2 AS group_level, deal_year, country_code, raised_amount_usd
    FROM venture_stage_rounds WHERE deal_year IS NOT NULL AND country_code IS NOT NULL
    UNION BY NAME
    SELECT 3 AS group_level, deal_year, investment_type, raised_amount_usd
    FROM venture_stage_rounds WHERE deal_year IS NOT NULL AND investment_type IS NOT NULL
    UNION BY NAME
    SELECT 4 AS group_level, country_code, investment_type, raised_amount_usd
    FROM venture_stage_rounds WHERE country_code IS NOT NULL AND investment_type IS NOT NULL
    UNION BY NAME
    SELECT 5 AS group_level, deal_year, raised_amount_usd
    FROM venture_stage_rounds WHERE deal_year IS NOT NULL
)
WHERE raised_amount_usd IS NOT NULL
