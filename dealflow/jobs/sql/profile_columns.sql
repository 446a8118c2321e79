-- Rows, nulls and distinct values of every column of the raw tables.
WITH counted AS (
        SELECT 'organizations' AS table_name, to_json(t) AS counts
    FROM (SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] FROM organizations) t
    UNION ALL
    SELECT 'ipos', to_json(t)
    FROM (SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] FROM ipos) t
    UNION ALL
    SELECT 'funding_rounds', to_json(t)
    FROM (SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] FROM funding_rounds) t
    UNION ALL
    SELECT 'investments', to_json(t)
    FROM (SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] FROM investments) t
    UNION ALL
    SELECT 'acquisitions', to_json(t)
    FROM (SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] FROM acquisitions) t
    UNION ALL
    SELECT 'b_companies', to_json(t)
    FROM (SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] FROM b_companies) t
    UNION ALL
    SELECT 'b_round_details', to_json(t)
    FROM (SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] FROM b_round_details) t
    UNION ALL
    SELECT 'b_mergers', to_json(t)
    FROM (SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] FROM b_mergers) t
    UNION ALL
    SELECT 'crosswalk', to_json(t)
    FROM (SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] FROM crosswalk) t
    UNION ALL
    SELECT 'applications', to_json(t)
    FROM (SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] FROM applications) t
),
by_column AS (
    SELECT
        table_name,
        unnest(json_keys(counts)) AS column_name,
        generate_subscripts(json_keys(counts), 1)::INTEGER AS column_no,
        unnest(json_extract(counts, '$.*'))::BIGINT[] AS n
    FROM counted
)
SELECT
    table_name, column_name, column_no,
    n[1] AS row_count, n[1] - n[2] AS null_rows, n[3] AS distinct_values, n[3] = 0 AS all_null
FROM by_column
