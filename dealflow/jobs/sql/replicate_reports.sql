-- The cells of all 40 tables over the published deal table.
-- uses: reported_deals=masked_deals report_cells
SELECT * FROM report_cells
