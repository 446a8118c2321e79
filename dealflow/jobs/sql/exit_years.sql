-- The year in which each company was first bought.
-- uses: acquisitions_a
SELECT org_uuid, min(deal_year) AS exit_year FROM acquisitions_a GROUP BY org_uuid
