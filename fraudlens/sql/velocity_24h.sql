-- with: clean
WITH gapped AS (
  SELECT user_id, date_diff('microsecond',
                 lag(purchase_time) OVER (PARTITION BY user_id ORDER BY purchase_time, purchase_id),
                 purchase_time) / 1000000.0 AS gap
  FROM clean WHERE purchase_time IS NOT NULL
  UNION ALL
  SELECT user_id, NULL::DOUBLE FROM clean WHERE purchase_time IS NULL
)
SELECT user_id, avg(CASE WHEN gap < 86400 THEN 1.0 ELSE 0.0 END) AS velocity_24h FROM gapped GROUP BY user_id
