-- Topic companies without an application code.
-- uses: eligible_companies
SELECT
    org_uuid, org_name, profile_url, country_code, description,
    regexp_extract(description, '(?i)machine\W*learning|computer\W*vision') AS matched_text
FROM eligible_companies o
WHERE NOT EXISTS (SELECT 1 FROM applications a WHERE a.org_uuid = o.org_uuid AND a.application_code IS NOT NULL)
