-- How far the sources' yearly company totals lie apart.
-- uses: company_year_gaps
SELECT
    avg(gap) AS mean_gap,
    median(gap) AS median_gap,
    count(*) FILTER (gap = 0) AS equal_rows,
    count(*) FILTER (abs(gap) > 0 AND abs(gap) <= 0.5) AS small_gap_rows,
    count(*) FILTER (abs(gap) > 0.5) AS large_gap_rows,
    count(a_total + b_total) FILTER (gap > 0.5) AS a_higher,
    count(a_total + b_total) FILTER (gap < -0.5) AS b_higher
FROM company_year_gaps
