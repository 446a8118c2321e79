-- Source A's organizations with their whole description and whether it is on topic.
SELECT
    *,
    short_description || ' ' || long_description AS description,
    regexp_matches(short_description || ' ' || long_description, '(?i)machine\W*learning|computer\W*vision') AS on_topic
FROM organizations
