-- US companies with a focus investor, an unknown one, both and neither.
-- uses: company_flags
SELECT
    count(*) AS companies,
    count(*) FILTER (has_focus = 1) AS with_focus,
    count(*) FILTER (has_unknown = 1) AS with_unknown,
    count(*) FILTER (has_focus = 1 AND has_unknown = 1) AS with_both,
    count(*) FILTER (has_focus = 0 AND has_unknown = 0) AS with_neither
FROM company_flags
