feats AS (
  SELECT purchase_id,
         first(time_since_signup_hours ORDER BY time_since_signup_hours, purchase_value, age, hour_of_day) AS f_tssh,
         first(purchase_value ORDER BY time_since_signup_hours, purchase_value, age, hour_of_day) AS f_pv,
         first(age::DOUBLE ORDER BY time_since_signup_hours, purchase_value, age, hour_of_day) AS f_age,
         first(hour_of_day::DOUBLE ORDER BY time_since_signup_hours, purchase_value, age, hour_of_day) AS f_hod
  FROM clean
  WHERE time_since_signup_hours IS NOT NULL AND purchase_value IS NOT NULL AND age IS NOT NULL
    AND hour_of_day IS NOT NULL
  GROUP BY purchase_id
),
raw_nodes AS (SELECT DISTINCT tree, node, feature, threshold, left_child, right_child, value FROM forest_nodes),
nodes AS (
  SELECT n.tree, n.node, n.feature, n.threshold, n.value,
         CASE WHEN l.node IS NOT NULL AND r.node IS NOT NULL THEN n.left_child END AS left_child,
         CASE WHEN l.node IS NOT NULL AND r.node IS NOT NULL THEN n.right_child END AS right_child
  FROM raw_nodes n
  LEFT JOIN raw_nodes l ON l.tree = n.tree AND l.node = n.left_child
  LEFT JOIN raw_nodes r ON r.tree = n.tree AND r.node = n.right_child
),
walk AS (
  SELECT f.purchase_id, n.tree, n.node, CAST(NULL AS VARCHAR) AS feature, 0.0::DOUBLE AS credit
  FROM feats f JOIN nodes n ON n.node = 0
  UNION ALL
  SELECT w.purchase_id, w.tree, c.node, p.feature, c.value - p.value
  FROM walk w
  JOIN nodes p ON p.tree = w.tree AND p.node = w.node AND p.feature IS NOT NULL
   AND p.left_child IS NOT NULL AND p.right_child IS NOT NULL
  JOIN feats f ON f.purchase_id = w.purchase_id
  JOIN nodes c ON c.tree = p.tree
   AND c.node = CASE WHEN (CASE p.feature WHEN 'time_since_signup_hours' THEN f.f_tssh
                                          WHEN 'purchase_value' THEN f.f_pv
                                          WHEN 'age' THEN f.f_age
                                          WHEN 'hour_of_day' THEN f.f_hod END) <= p.threshold
                     THEN p.left_child ELSE p.right_child END
),
ntrees AS (SELECT count(DISTINCT tree)::DOUBLE AS k FROM nodes),
scores AS (
  SELECT w.purchase_id, sum(n.value) / (SELECT k FROM ntrees) AS probability
  FROM walk w JOIN nodes n ON n.tree = w.tree AND n.node = w.node
   AND (n.feature IS NULL OR n.left_child IS NULL OR n.right_child IS NULL)
  GROUP BY w.purchase_id
),
feature_names AS (
  SELECT * FROM (VALUES ('time_since_signup_hours'), ('purchase_value'), ('age'), ('hour_of_day')) t(feature)
),
contrib AS (
  SELECT f.purchase_id, fn.feature,
         coalesce((SELECT sum(w.credit) FROM walk w WHERE w.purchase_id = f.purchase_id AND w.feature = fn.feature), 0.0)
           / (SELECT k FROM ntrees) AS contribution,
         CASE fn.feature WHEN 'time_since_signup_hours' THEN f.f_tssh WHEN 'purchase_value' THEN f.f_pv
                         WHEN 'age' THEN f.f_age WHEN 'hour_of_day' THEN f.f_hod END AS value
  FROM feats f CROSS JOIN feature_names fn
),
base AS (SELECT avg(value) AS base_value FROM nodes WHERE node = 0),
mean_abs AS (
  SELECT CAST(row_number() OVER (ORDER BY avg(abs(contribution)) DESC, feature) AS INTEGER) AS rank, feature,
         avg(abs(contribution)) AS mean_abs
  FROM contrib GROUP BY feature
),
ordered AS (
  SELECT purchase_id, feature, value, contribution,
         CAST(row_number() OVER (PARTITION BY purchase_id ORDER BY abs(contribution) DESC, feature) AS INTEGER) AS rank
  FROM contrib
)
