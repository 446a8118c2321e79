-- The funding round rows that share an identifier, if some identifier stands for different rows.
WITH uses AS (
    SELECT round_uuid, count(*) AS key_rows, count(DISTINCT r) AS key_versions FROM funding_rounds r GROUP BY round_uuid
)
SELECT *
FROM funding_rounds
JOIN uses USING (round_uuid)
WHERE key_rows > 1 AND EXISTS (SELECT 1 FROM uses WHERE key_versions > 1)
