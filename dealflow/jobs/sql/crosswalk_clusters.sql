-- Every identifier with the cluster of all identifiers that it can reach.
WITH RECURSIVE links AS (
    SELECT
        row_number() OVER () AS link,
        ['url:' || profile_url, 'registry:' || registry_id, 'company:' || company_id] AS names
    FROM crosswalk
),
members AS MATERIALIZED (
    SELECT * FROM (SELECT link, unnest(names) AS identifier FROM links) WHERE identifier IS NOT NULL
),
edges AS MATERIALIZED (
    SELECT DISTINCT a.identifier, b.identifier AS other FROM members a JOIN members b USING (link)
),
reach AS (
    SELECT identifier, other FROM edges
    UNION
    SELECT r.identifier, e.other FROM reach r JOIN edges e ON e.identifier = r.other
)
SELECT
    identifier,
    min(other) AS cluster_id,
    count(*) AS cluster_size,
    count(*) > count(DISTINCT split_part(other, ':', 1)) AS ambiguous
FROM reach
GROUP BY identifier
