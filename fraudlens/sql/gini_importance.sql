WITH n AS (SELECT DISTINCT * FROM forest_nodes),
splits AS (
  SELECT p.tree, p.feature, p.weight * p.impurity - l.weight * l.impurity - r.weight * r.impurity AS credit
  FROM n p JOIN n l ON l.tree = p.tree AND l.node = p.left_child
           JOIN n r ON r.tree = p.tree AND r.node = p.right_child
  WHERE p.feature IS NOT NULL
), per_tree AS (SELECT tree, feature, sum(credit) AS credit FROM splits GROUP BY tree, feature),
shares AS (
  SELECT feature, CASE WHEN sum(credit) OVER (PARTITION BY tree) <> 0
                       THEN credit / sum(credit) OVER (PARTITION BY tree) ELSE 0.0 END AS share
  FROM per_tree
), feats AS (
  SELECT * FROM (VALUES ('time_since_signup_hours'), ('purchase_value'), ('age'), ('hour_of_day')) t(feature)
), imp AS (
  SELECT f.feature, coalesce(sum(s.share), 0.0) / (SELECT count(DISTINCT tree) FROM n) AS imp
  FROM feats f FULL JOIN shares s USING (feature) GROUP BY f.feature
), normed AS (
  SELECT feature, CASE WHEN sum(imp) OVER () > 0 THEN imp / sum(imp) OVER () ELSE 0.0 END AS importance FROM imp
)
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY importance DESC, feature) AS INTEGER) AS rank, feature, importance
  FROM normed) WHERE rank <= 10
