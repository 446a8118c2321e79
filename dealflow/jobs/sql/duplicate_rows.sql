-- Every copy of a repeated investor row.
SELECT *, count(*) OVER (PARTITION BY round_uuid, investor_uuid, investor_name, updated_at) AS copies
FROM investments
QUALIFY copies > 1
