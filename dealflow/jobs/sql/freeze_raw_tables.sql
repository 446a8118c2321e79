-- What the dated and latest copies of each raw table must hold. The crosswalk gains a column.
-- uses: profile_columns enrich_crosswalk
WITH frozen AS (
    SELECT
        table_name,
        CASE table_name WHEN 'crosswalk' THEN (SELECT count(*) FROM enrich_crosswalk) ELSE max(row_count) END AS stored,
        (count(*) + (table_name = 'crosswalk')::INTEGER)::INTEGER AS column_count
    FROM profile_columns
    GROUP BY table_name
)
SELECT
    table_name, unnest(['dated', 'latest']) AS copy_name, DATE '2021-07-01' AS snapshot_date,
    stored AS row_count, column_count, stored AS csv_rows
FROM frozen
