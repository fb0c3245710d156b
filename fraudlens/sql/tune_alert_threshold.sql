WITH amounts AS (SELECT purchase_id, max(purchase_value) AS amount FROM purchases WHERE NOT isnan(purchase_value) GROUP BY 1),
scores AS (
  SELECT s.*, coalesce(amount, 0) AS amount FROM (SELECT DISTINCT * FROM model_scores WHERE probability IS NOT NULL) s LEFT JOIN amounts USING (purchase_id)
),
tuning AS (SELECT * FROM scores WHERE fold IS NOT NULL),
tried AS (SELECT DISTINCT model, probability AS threshold FROM tuning UNION SELECT DISTINCT model, 0.0 FROM tuning),
costs AS (
  SELECT model, threshold, round(sum(CASE WHEN label = 0 AND probability > threshold THEN 10.0 WHEN label = 1 AND probability <= threshold THEN amount ELSE 0 END), 2) AS cost
  FROM tried JOIN tuning USING (model) GROUP BY 1, 2
),
best AS (SELECT model, threshold, cost AS tuning_cost FROM costs QUALIFY row_number() OVER (PARTITION BY model ORDER BY cost, threshold DESC) = 1),
held AS (
  SELECT model, count(*) FILTER (label = 0 AND probability <= threshold) AS tn, count(*) FILTER (label = 0 AND probability > threshold) AS fp,
         count(*) FILTER (label = 1 AND probability <= threshold) AS fn, count(*) FILTER (label = 1 AND probability > threshold) AS tp,
         round(sum(CASE WHEN label = 0 AND probability > threshold THEN 10.0 WHEN label = 1 AND probability <= threshold THEN amount ELSE 0 END), 2) AS cost,
         round(sum(CASE WHEN label = 0 AND probability > 0.5 THEN 10.0 WHEN label = 1 AND probability <= 0.5 THEN amount ELSE 0 END), 2) AS default_cost
  FROM scores JOIN best USING (model) WHERE fold IS NULL GROUP BY 1
)
SELECT model, threshold, tuning_cost, coalesce(tn, 0) AS tn, coalesce(fp, 0) AS fp, coalesce(fn, 0) AS fn, coalesce(tp, 0) AS tp,
       CASE WHEN 2 * tp + fp + fn > 0 THEN 2.0 * tp / (2 * tp + fp + fn) ELSE 0.0 END AS f1,
       coalesce(cost, 0) AS cost, coalesce(default_cost, 0) AS default_cost
FROM best LEFT JOIN held USING (model)
