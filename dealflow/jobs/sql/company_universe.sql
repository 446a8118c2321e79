-- The URLs and application codes on either topic list.
-- uses: topic_companies_a topic_companies_b
SELECT
    profile_url,
    application_code,
    EXISTS (SELECT 1 FROM topic_companies_a a WHERE a.profile_url = u.profile_url) AS in_a,
    EXISTS (SELECT 1 FROM topic_companies_b b WHERE b.profile_url = u.profile_url) AS in_b
FROM (
    SELECT profile_url, application_code FROM topic_companies_a
    UNION
    SELECT profile_url, application_code FROM topic_companies_b
) u
WHERE profile_url IS NOT NULL
