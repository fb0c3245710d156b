WITH s AS (SELECT DISTINCT * FROM model_scores WHERE fold IS NOT NULL),
c AS (
  SELECT model, fold,
         count(*) FILTER (WHERE label = 0 AND prediction = 1) AS fp,
         count(*) FILTER (WHERE label = 1 AND prediction = 0) AS fn,
         count(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp
  FROM s WHERE prediction IS NOT NULL GROUP BY model, fold
), f AS (
  SELECT model, fold, CASE WHEN 2 * tp + fp + fn > 0 THEN 2.0 * tp / (2 * tp + fp + fn) ELSE 0.0 END AS f1 FROM c
), d AS (
  SELECT model, fold, probability, count(*) AS n, sum(label) AS pos FROM s WHERE probability IS NOT NULL
  GROUP BY model, fold, probability
), r AS (
  SELECT *, sum(n) OVER w AS cn, sum(pos) OVER w AS cp FROM d
  WINDOW w AS (PARTITION BY model, fold ORDER BY probability DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), a AS (
  SELECT model, fold, CASE WHEN sum(pos) > 0 THEN sum(pos * cp / cn) / sum(pos) ELSE 0.0 END AS ap
  FROM r GROUP BY model, fold
)
SELECT model, CAST(count(*) AS INTEGER) AS folds, avg(f1) AS f1_mean, stddev_pop(f1) AS f1_std,
       avg(ap) AS ap_mean, stddev_pop(ap) AS ap_std
FROM f JOIN a USING (model, fold) GROUP BY model
