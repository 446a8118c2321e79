-- Every company once per application code, with the code's security flag.
SELECT DISTINCT
    org_uuid, org_name, application_code,
    CASE WHEN application_code IN (1, 3, 4, 7, 8, 11, 15, 16, 17) THEN 1 ELSE 0 END AS security_flag
FROM organizations
LEFT JOIN applications USING (org_uuid)
WHERE primary_role = 'company'
