-- The companies that each candidate keyword finds, and those that only it finds.
WITH keywords (keyword, pattern) AS (
    VALUES
        ('machine_learning', 'machine\W*learning'),
        ('computer_vision', 'computer\W*vision'),
        ('deep_learning', 'deep\W*learning'),
        ('neural_net', 'neural\W*net'),
        ('artificial_intelligence', 'artificial\W*intelligence')
),
hits AS (
    SELECT
        keyword,
        org_uuid,
        count(*) OVER (PARTITION BY org_uuid) = 1 AS sole,
        profile_url IN (SELECT profile_url FROM expert_lists) AS listed
    FROM organizations
    JOIN keywords ON regexp_matches(short_description || ' ' || long_description, '(?i)' || pattern)
    WHERE primary_role = 'company'
)
SELECT
    keyword,
    count(org_uuid) AS companies,
    count(*) FILTER (sole) AS sole_companies,
    count(*) FILTER (listed) AS expert_companies,
    count(*) FILTER (sole AND listed) AS sole_expert_companies
FROM keywords
LEFT JOIN hits USING (keyword)
GROUP BY keyword
