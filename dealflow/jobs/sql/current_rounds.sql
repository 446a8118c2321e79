-- Each funding round's newest row.
SELECT *
FROM funding_rounds
QUALIFY row_number() OVER (
    PARTITION BY round_uuid
    ORDER BY
        updated_at DESC, raised_amount_usd DESC NULLS LAST, org_uuid DESC NULLS LAST, org_name DESC NULLS LAST,
        country_code DESC NULLS LAST, investment_type DESC NULLS LAST, announced_on DESC NULLS LAST,
        post_money_valuation_usd DESC NULLS LAST
) = 1
