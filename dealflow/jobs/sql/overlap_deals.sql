-- Both sources' deals of source B's topic companies, in millions.
-- uses: compared_rows
SELECT DISTINCT * EXCLUDE (investor_region) FROM compared_rows
