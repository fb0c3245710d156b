-- with: enriched
WITH sample AS (SELECT class FROM enriched LIMIT 50000),
labels AS (SELECT DISTINCT class AS label FROM sample)
SELECT label, 1.0 / (SELECT count(*) FROM labels) AS share FROM labels
