-- Whether each record of either source is on topic.
-- uses: described_organizations described_b_companies
SELECT 'A' AS source_name, org_uuid AS record_id, on_topic FROM described_organizations
UNION ALL
SELECT 'B', company_id::VARCHAR, on_topic FROM described_b_companies
