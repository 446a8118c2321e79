-- The distinct rounds that pass the listing-date rule in each direction.
WITH listed AS (
    SELECT r.round_uuid, r.org_uuid, r.announced_on, r.raised_amount_usd, i.went_public_on
    FROM funding_rounds r
    LEFT JOIN ipos i ON i.org_uuid = r.org_uuid
)
SELECT 'after_listing' AS keep_rule, * EXCLUDE (went_public_on)
FROM listed WHERE went_public_on IS NULL OR went_public_on < announced_on
UNION
SELECT 'before_listing', * EXCLUDE (went_public_on)
FROM listed WHERE went_public_on IS NULL OR went_public_on > announced_on
