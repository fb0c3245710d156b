-- with: enriched
WITH gapped AS (
  SELECT *, date_diff('microsecond',
                      lag(purchase_time) OVER (PARTITION BY user_id ORDER BY purchase_time, purchase_id),
                      purchase_time) / 1000000.0 AS gap
  FROM enriched WHERE purchase_time IS NOT NULL
  UNION ALL
  SELECT *, NULL::DOUBLE AS gap FROM enriched WHERE purchase_time IS NULL
), agg AS (
  SELECT user_id,
         min(signup_time) AS signup_time, min(purchase_time) AS first_purchase,
         max(purchase_time) AS last_purchase, count(purchase_time) AS purchases,
         avg(purchase_value) AS avg_purchase_value, median(purchase_value) AS median_purchase_value,
         coalesce(sum(purchase_value), 0.0) AS total_purchase_value,
         avg(time_since_signup_hours) AS avg_time_since_signup_hours,
         avg(CASE WHEN source IS NOT NULL THEN (source = 'mobile')::DOUBLE END) AS share_mobile,
         avg(CASE WHEN source IS NOT NULL THEN (source = 'ads')::DOUBLE END) AS share_ads,
         avg(CASE WHEN source IS NOT NULL THEN (source = 'seo')::DOUBLE END) AS share_seo,
         count(DISTINCT device_id) AS unique_devices, count(DISTINCT browser) AS unique_browsers,
         avg(hour_of_day) AS avg_hour,
         avg(CASE WHEN gap < 86400 THEN 1.0 ELSE 0.0 END) AS velocity_24h
  FROM gapped GROUP BY user_id
), rated AS (
  SELECT *, CAST(CASE WHEN first_purchase IS NOT NULL
                      THEN greatest(date_diff('day', first_purchase::DATE, last_purchase::DATE), 1) END AS INTEGER) AS active_days
  FROM agg
)
SELECT user_id, signup_time, first_purchase, last_purchase, purchases, avg_purchase_value, median_purchase_value,
       total_purchase_value, avg_time_since_signup_hours, share_mobile, share_ads, share_seo, unique_devices,
       unique_browsers, avg_hour, active_days, purchases / active_days AS transactions_per_day, velocity_24h
FROM rated
