-- with: enriched
WITH p AS (SELECT class AS label, count(*) AS rows FROM enriched GROUP BY class),
     c AS (SELECT Class AS label, count(*) AS rows FROM card_transactions GROUP BY Class)
SELECT 'purchases' AS dataset, label, rows, rows / sum(rows) OVER () AS share FROM p
UNION ALL
SELECT 'cards' AS dataset, label, rows, rows / sum(rows) OVER () AS share FROM c
