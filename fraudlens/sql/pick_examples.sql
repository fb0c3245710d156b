WITH s AS (SELECT DISTINCT * FROM model_scores WHERE fold IS NULL AND probability IS NOT NULL),
p AS (
  SELECT model,
         coalesce(min(purchase_id) FILTER (WHERE label = 1 AND prediction = 1),
                  first(purchase_id ORDER BY probability DESC, purchase_id)) AS true_positive,
         coalesce(min(purchase_id) FILTER (WHERE label = 0 AND prediction = 1),
                  first(purchase_id ORDER BY probability DESC, purchase_id) FILTER (WHERE label = 0)) AS fp0,
         coalesce(min(purchase_id) FILTER (WHERE label = 1 AND prediction = 0),
                  first(purchase_id ORDER BY probability, purchase_id) FILTER (WHERE label = 1)) AS fn0
  FROM s GROUP BY model
), k AS (
  SELECT model, 'true_positive' AS kind, true_positive AS purchase_id FROM p
  UNION ALL SELECT model, 'false_positive', coalesce(fp0, true_positive) FROM p
  UNION ALL SELECT model, 'false_negative', coalesce(fn0, true_positive) FROM p
)
SELECT k.model, k.kind, k.purchase_id, s.probability, s.label, s.prediction
FROM k JOIN s ON s.model = k.model AND s.purchase_id = k.purchase_id
