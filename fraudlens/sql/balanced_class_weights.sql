-- with: enriched
WITH @TRAINING_ROWS,
cards AS (
  SELECT Class FROM card_transactions
  WHERE card_tx_id IS NOT NULL AND Class IS NOT NULL AND @CARD_COMPLETE
),
p AS (SELECT class AS label, count(*) AS rows FROM training_rows GROUP BY class),
c AS (SELECT Class AS label, count(*) AS rows FROM cards GROUP BY Class)
SELECT 'purchases' AS dataset, label, rows, sum(rows) OVER () / (count(*) OVER () * rows) AS weight FROM p
UNION ALL
SELECT 'cards', label, rows, sum(rows) OVER () / (count(*) OVER () * rows) FROM c
