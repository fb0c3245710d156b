WITH s AS (SELECT DISTINCT * FROM model_scores WHERE fold IS NULL),
c AS (
  SELECT model,
         count(*) FILTER (WHERE label = 0 AND prediction = 0) AS tn,
         count(*) FILTER (WHERE label = 0 AND prediction = 1) AS fp,
         count(*) FILTER (WHERE label = 1 AND prediction = 0) AS fn,
         count(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp
  FROM s WHERE prediction IS NOT NULL GROUP BY model
), d AS (
  SELECT model, probability, count(*) AS n, sum(label) AS pos FROM s WHERE probability IS NOT NULL
  GROUP BY model, probability
), r AS (
  SELECT *, sum(n) OVER w AS cn, sum(pos) OVER w AS cp FROM d
  WINDOW w AS (PARTITION BY model ORDER BY probability DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), a AS (
  SELECT model, CASE WHEN sum(pos) > 0 THEN sum(pos * cp / cn) / sum(pos) ELSE 0.0 END AS average_precision
  FROM r GROUP BY model
)
SELECT model, tn, fp, fn, tp, tp + fn AS positive_support, tn + fp AS negative_support,
       CASE WHEN 2 * tp + fp + fn > 0 THEN 2.0 * tp / (2 * tp + fp + fn) ELSE 0.0 END AS f1, average_precision
FROM c FULL JOIN a USING (model)
