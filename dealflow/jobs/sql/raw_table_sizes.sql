-- The rows and distinct rows of each raw table.
SELECT 'organizations' AS table_name, count(*) AS row_count, count(DISTINCT t) AS distinct_rows FROM organizations t
UNION ALL
SELECT 'ipos' AS table_name, count(*) AS row_count, count(DISTINCT t) AS distinct_rows FROM ipos t
UNION ALL
SELECT 'funding_rounds' AS table_name, count(*) AS row_count, count(DISTINCT t) AS distinct_rows FROM funding_rounds t
UNION ALL
SELECT 'investments' AS table_name, count(*) AS row_count, count(DISTINCT t) AS distinct_rows FROM investments t
UNION ALL
SELECT 'acquisitions' AS table_name, count(*) AS row_count, count(DISTINCT t) AS distinct_rows FROM acquisitions t
UNION ALL
SELECT 'b_companies' AS table_name, count(*) AS row_count, count(DISTINCT t) AS distinct_rows FROM b_companies t
UNION ALL
SELECT 'b_round_details' AS table_name, count(*) AS row_count, count(DISTINCT t) AS distinct_rows FROM b_round_details t
UNION ALL
SELECT 'b_mergers' AS table_name, count(*) AS row_count, count(DISTINCT t) AS distinct_rows FROM b_mergers t
UNION ALL
SELECT 'crosswalk' AS table_name, count(*) AS row_count, count(DISTINCT t) AS distinct_rows FROM crosswalk t
UNION ALL
SELECT 'applications' AS table_name, count(*) AS row_count, count(DISTINCT t) AS distinct_rows FROM applications t
