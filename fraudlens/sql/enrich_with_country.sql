-- with: enriched
SELECT * FROM enriched
