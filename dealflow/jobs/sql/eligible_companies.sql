-- Source A's never-listed, funded or bought companies that are on topic.
-- uses: described_organizations
SELECT *
FROM described_organizations o
WHERE on_topic
    AND primary_role = 'company'
    AND (last_funding_on IS NOT NULL OR org_status = 'acquired')
    AND NOT EXISTS (SELECT 1 FROM ipos i WHERE i.org_uuid = o.org_uuid)
