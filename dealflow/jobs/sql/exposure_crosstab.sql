-- US companies' disclosed money by exposure, under the column keys "both" and "neither".
-- uses: company_flags
SELECT
    has_focus,
    has_unknown,
    CASE has_focus + has_unknown WHEN 0 THEN 0 WHEN 1 THEN sum(disclosed_sum) END AS both0_neither0,
    CASE has_focus + has_unknown WHEN 0 THEN sum(disclosed_sum) WHEN 1 THEN 0 END AS both0_neither1,
    CASE has_focus + has_unknown WHEN 2 THEN sum(disclosed_sum) END AS both1_neither0,
    CASE has_focus + has_unknown WHEN 2 THEN 0::DOUBLE END AS both1_neither1
FROM company_flags
GROUP BY has_focus, has_unknown
