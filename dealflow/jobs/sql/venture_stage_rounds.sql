-- Every recorded row of an equity round, with its year.
SELECT *, year(announced_on)::INTEGER AS deal_year
FROM funding_rounds
WHERE investment_type IN (
    'pre_seed', 'seed', 'angel', 'series_a', 'series_b', 'series_c', 'series_d', 'series_e', 'series_f',
    'series_g', 'series_h', 'series_i', 'series_j', 'series_unknown', 'private_equity', 'convertible_note',
    'corporate_round', 'undisclosed'
)
