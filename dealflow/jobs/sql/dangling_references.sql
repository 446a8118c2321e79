-- Per referring column of the raw tables, the rows and values that point nowhere.
WITH known (orgs, urls, rounds, companies, registries) AS (
    SELECT
        (SELECT list(org_uuid) FROM organizations), (SELECT list(profile_url) FROM organizations),
        (SELECT list(round_uuid) FROM funding_rounds),
        (SELECT list(company_id::VARCHAR) FROM b_companies), (SELECT list(registry_id::VARCHAR) FROM b_companies)
),
targets AS (
    SELECT DISTINCT target, unnest(items) AS item FROM known UNPIVOT (items FOR target IN (COLUMNS(*)))
),
referring (table_name, column_name, target, items) AS (
    SELECT 'organizations', 'parent_uuid', 'orgs', list(parent_uuid) FROM organizations
    UNION ALL SELECT 'ipos', 'org_uuid', 'orgs', list(org_uuid) FROM ipos
    UNION ALL SELECT 'funding_rounds', 'org_uuid', 'orgs', list(org_uuid) FROM funding_rounds
    UNION ALL SELECT 'investments', 'investor_uuid', 'orgs', list(investor_uuid) FROM investments
    UNION ALL SELECT 'acquisitions', 'acquiree_uuid', 'orgs', list(acquiree_uuid) FROM acquisitions
    UNION ALL SELECT 'acquisitions', 'acquirer_uuid', 'orgs', list(acquirer_uuid) FROM acquisitions
    UNION ALL SELECT 'applications', 'org_uuid', 'orgs', list(org_uuid) FROM applications
    UNION ALL SELECT 'crosswalk', 'profile_url', 'urls', list(profile_url) FROM crosswalk
    UNION ALL SELECT 'expert_lists', 'profile_url', 'urls', list(profile_url) FROM expert_lists
    UNION ALL SELECT 'investments', 'round_uuid', 'rounds', list(round_uuid) FROM investments
    UNION ALL SELECT 'b_round_details', 'company_id', 'companies', list(company_id::VARCHAR) FROM b_round_details
    UNION ALL SELECT 'crosswalk', 'company_id', 'companies', list(company_id::VARCHAR) FROM crosswalk
    UNION ALL SELECT 'b_mergers', 'target_registry_id', 'registries', list(target_registry_id::VARCHAR) FROM b_mergers
    UNION ALL SELECT 'crosswalk', 'registry_id', 'registries', list(registry_id::VARCHAR) FROM crosswalk
),
dangling AS (
    SELECT table_name, column_name, item, count(*) AS copies
    FROM (SELECT table_name, column_name, target, unnest(items) AS item FROM referring)
    ANTI JOIN targets USING (target, item)
    WHERE item IS NOT NULL
    GROUP BY ALL
)
SELECT
    table_name, column_name, row_count, null_rows,
    coalesce(sum(copies), 0)::BIGINT AS dangling_rows,
    count(item) AS dangling_values,
    first(item ORDER BY copies DESC, item) AS commonest_value
FROM (
    SELECT
        table_name, column_name,
        coalesce(len(items), 0) AS row_count, coalesce(len(items) - list_count(items), 0) AS null_rows
    FROM referring
)
LEFT JOIN dangling USING (table_name, column_name)
GROUP BY ALL
