-- with: clean
SELECT user_id, min(signup_time) AS signup_time, min(purchase_time) AS first_purchase,
       max(purchase_time) AS last_purchase, count(purchase_time) AS purchases
FROM clean GROUP BY user_id
