-- Each reconciled company-year with the gap between the sources and its band.
-- uses: reconciled_totals
SELECT
    *,
    -- Rounded as a decimal, so that half a dollar always goes away from zero.
    round((coalesce(a_total, 0) - coalesce(b_total, 0))::VARCHAR::DECIMAL(38, 22), 6)::DOUBLE AS gap,
    CASE WHEN gap = 0 THEN 'equal' WHEN abs(gap) <= 0.5 THEN 'small' ELSE 'large' END AS gap_band
FROM reconciled_totals
