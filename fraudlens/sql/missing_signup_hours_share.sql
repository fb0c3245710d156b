-- with: enriched
SELECT avg((time_since_signup_hours IS NULL)::DOUBLE) AS missing_share FROM enriched
