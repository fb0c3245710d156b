-- with: clean
SELECT user_id, avg(purchase_value) AS avg_purchase_value, median(purchase_value) AS median_purchase_value,
       coalesce(sum(purchase_value), 0.0) AS total_purchase_value,
       avg(time_since_signup_hours) AS avg_time_since_signup_hours, avg(hour_of_day) AS avg_hour
FROM clean GROUP BY user_id
