-- with: enriched
WITH top AS (
  SELECT country, avg(class::DOUBLE) AS rate FROM enriched GROUP BY country
), ranked AS (
  SELECT country, rate, row_number() OVER (ORDER BY rate DESC, country) AS r FROM top
), p AS (SELECT class, count(*) AS n FROM enriched GROUP BY class),
c AS (SELECT Class, count(*) AS n FROM card_transactions GROUP BY Class),
labels AS (SELECT DISTINCT class AS label FROM (SELECT class FROM enriched LIMIT 50000))
SELECT 'rows' AS metric, 'enriched_purchases' AS key, count(*)::DOUBLE AS value FROM enriched
UNION ALL SELECT 'rows', 'user_features', count(DISTINCT user_id)::DOUBLE FROM enriched
UNION ALL SELECT 'rows', 'card_transactions', count(*)::DOUBLE FROM card_transactions
UNION ALL SELECT 'columns', 'enriched_purchases', 20.0
UNION ALL SELECT 'columns', 'user_features', 18.0
UNION ALL SELECT 'columns', 'card_transactions', 32.0
UNION ALL SELECT 'time_since_signup_missing_share', NULL, avg((time_since_signup_hours IS NULL)::DOUBLE) FROM enriched
UNION ALL SELECT 'median_time_since_signup_by_class', class::VARCHAR, median(time_since_signup_hours) FROM enriched GROUP BY class
UNION ALL SELECT 'fraud_class_distribution', class::VARCHAR, n / sum(n) OVER () FROM p
UNION ALL SELECT 'credit_class_distribution', Class::VARCHAR, n / sum(n) OVER () FROM c
UNION ALL SELECT 'smote_distribution', label::VARCHAR, 1.0 / (SELECT count(*) FROM labels) FROM labels
UNION ALL SELECT 'top_countries_by_fraud_rate', country, rate FROM ranked WHERE r <= 5
