-- The quality findings for each of the seven extracts.
-- uses: topic_companies_a topic_companies_b matched_companies venture_deals_a
-- uses: acquisitions_a venture_deals_b acquisitions_b
WITH docs AS (
    SELECT 'topic_companies_a' AS extract_name, to_json(t) AS doc FROM topic_companies_a t
    UNION ALL
    SELECT 'topic_companies_b', to_json(t) FROM topic_companies_b t
    UNION ALL
    SELECT 'matched_companies', to_json(t) FROM matched_companies t
    UNION ALL
    SELECT 'venture_deals_a', to_json(t) FROM venture_deals_a t
    UNION ALL
    SELECT 'acquisitions_a', to_json(t) FROM acquisitions_a t
    UNION ALL
    SELECT 'venture_deals_b', to_json(t) FROM venture_deals_b t
    UNION ALL
    SELECT 'acquisitions_b', to_json(t) FROM acquisitions_b t
),
counted AS (
    SELECT 'topic_companies_a' AS extract_name, to_json(t) AS counts
    FROM (SELECT count(DISTINCT COLUMNS(*)) FROM topic_companies_a) t
    UNION ALL
    SELECT 'topic_companies_b', to_json(t)
    FROM (SELECT count(DISTINCT COLUMNS(*)) FROM topic_companies_b) t
    UNION ALL
    SELECT 'matched_companies', to_json(t)
    FROM (SELECT count(DISTINCT COLUMNS(*)) FROM matched_companies) t
    UNION ALL
    SELECT 'venture_deals_a', to_json(t)
    FROM (SELECT count(DISTINCT COLUMNS(*)) FROM venture_deals_a) t
    UNION ALL
    SELECT 'acquisitions_a', to_json(t)
    FROM (SELECT count(DISTINCT COLUMNS(*)) FROM acquisitions_a) t
    UNION ALL
    SELECT 'venture_deals_b', to_json(t)
    FROM (SELECT count(DISTINCT COLUMNS(*)) FROM venture_deals_b) t
    UNION ALL
    SELECT 'acquisitions_b', to_json(t)
    FROM (SELECT count(DISTINCT COLUMNS(*)) FROM acquisitions_b) t
),
keys AS (
    SELECT
        extract_name,
        json_extract(counts, '$.*')::BIGINT[] AS n,
        list_max(n) AS key_values,
        json_keys(counts)[list_position(n, key_values)] AS likely_key,
        len(list_filter(n, lambda x: x = 0))::INTEGER AS empty_columns
    FROM counted
),
key_uses AS (
    SELECT extract_name, count(*) AS uses, count(DISTINCT doc::VARCHAR) AS versions
    FROM docs JOIN keys USING (extract_name)
    GROUP BY extract_name, json_extract(doc, '$.' || likely_key)::VARCHAR
)
SELECT
    extract_name,
    coalesce(sum(uses), 0)::BIGINT AS row_count,
    coalesce(sum(uses - versions), 0)::BIGINT AS surplus_rows,
    empty_columns, likely_key, key_values,
    key_values = coalesce(sum(versions), 0) AS key_is_unique,
    CASE WHEN key_is_unique THEN 0 ELSE coalesce(sum(uses) FILTER (uses > 1), 0) END::BIGINT AS shared_key_rows
FROM keys
LEFT JOIN key_uses USING (extract_name)
GROUP BY extract_name, empty_columns, likely_key, key_values
