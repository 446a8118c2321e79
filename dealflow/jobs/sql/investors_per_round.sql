-- The investor rows of each round.
SELECT round_uuid, count(*) AS investor_count FROM investments WHERE round_uuid IS NOT NULL GROUP BY round_uuid
