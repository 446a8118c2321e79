-- Each raw table's likely key and whether it is unique.
-- uses: profile_columns raw_table_sizes
SELECT
    table_name, s.row_count, distinct_rows, s.row_count - distinct_rows AS surplus_rows,
    column_name AS likely_key, distinct_values AS key_values, distinct_values = distinct_rows AS key_is_unique
FROM profile_columns
JOIN raw_table_sizes s USING (table_name)
QUALIFY row_number() OVER (PARTITION BY table_name ORDER BY distinct_values DESC, column_no) = 1
