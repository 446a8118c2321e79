-- The share of each experts' list that either topic list holds.
-- uses: topic_companies_a topic_companies_b
SELECT
    list_name,
    count(*) AS listed_rows,
    count(*) FILTER (
        profile_url IN (SELECT profile_url FROM topic_companies_a UNION SELECT profile_url FROM topic_companies_b)
    ) AS found_rows,
    found_rows / listed_rows AS recall
FROM expert_lists
GROUP BY list_name
