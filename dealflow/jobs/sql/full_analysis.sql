-- The cells of all 40 tables over the deal table built from the raw tables.
-- uses: reported_deals=investment_fact report_cells
SELECT * FROM report_cells
