-- with: clean
WITH keyed AS (SELECT *, @IP(ip_address) AS ip_int FROM clean),
timed AS (SELECT * FROM keyed WHERE purchase_time IS NOT NULL)
SELECT purchase_id, user_id, purchase_time, class,
       count(*) OVER (u RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING) AS user_before,
       avg(purchase_value) OVER (u RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING) AS user_avg_value,
       count(*) OVER (u RANGE BETWEEN INTERVAL 86399999999 MICROSECONDS PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING) AS user_24h,
       CASE WHEN device_id IS NOT NULL THEN
         count(DISTINCT user_id) OVER (d RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)
         - least(1, count(*) OVER (PARTITION BY device_id, user_id ORDER BY purchase_time RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING))
       END AS device_users,
       CASE WHEN device_id IS NOT NULL THEN count(*) OVER (d RANGE BETWEEN INTERVAL 86399999999 MICROSECONDS PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING) END AS device_24h,
       CASE WHEN ip_int IS NOT NULL THEN
         count(DISTINCT user_id) OVER (i RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)
         - least(1, count(*) OVER (PARTITION BY ip_int, user_id ORDER BY purchase_time RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING))
       END AS ip_users,
       CASE WHEN ip_int IS NOT NULL THEN count(*) OVER (i RANGE BETWEEN INTERVAL 86399999999 MICROSECONDS PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING) END AS ip_24h
FROM timed
WINDOW u AS (PARTITION BY user_id ORDER BY purchase_time), d AS (PARTITION BY device_id ORDER BY purchase_time), i AS (PARTITION BY ip_int ORDER BY purchase_time)
UNION ALL
SELECT purchase_id, user_id, purchase_time, class, NULL, NULL, NULL, NULL, NULL, NULL, NULL FROM keyed WHERE purchase_time IS NULL
