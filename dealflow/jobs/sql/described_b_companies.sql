-- Source B's companies with their whole description and whether it is on topic.
SELECT
    *,
    busdesc_short || ' ' || business_desc AS b_description,
    regexp_matches(busdesc_short || ' ' || business_desc, '(?i)machine\W*learning|computer\W*vision') AS on_topic
FROM b_companies
