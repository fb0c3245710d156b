-- with: clean
WITH agg AS (
  SELECT user_id, min(purchase_time) AS first_purchase, max(purchase_time) AS last_purchase,
         count(purchase_time) AS purchases
  FROM clean GROUP BY user_id
), rated AS (
  SELECT *, CAST(CASE WHEN first_purchase IS NOT NULL
                      THEN greatest(date_diff('day', first_purchase::DATE, last_purchase::DATE), 1) END AS INTEGER) AS active_days
  FROM agg
)
SELECT user_id, active_days, purchases / active_days AS transactions_per_day FROM rated
