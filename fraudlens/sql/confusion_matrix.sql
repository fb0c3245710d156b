WITH s AS (SELECT DISTINCT * FROM model_scores WHERE prediction IS NOT NULL),
c AS (
  SELECT model, fold,
         count(*) FILTER (WHERE label = 0 AND prediction = 0) AS tn,
         count(*) FILTER (WHERE label = 0 AND prediction = 1) AS fp,
         count(*) FILTER (WHERE label = 1 AND prediction = 0) AS fn,
         count(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp
  FROM s GROUP BY model, fold
)
SELECT model, fold, tn, fp, fn, tp, tp + fn AS positive_support, tn + fp AS negative_support FROM c
