SELECT purchase_id, user_id, signup_time, purchase_time, purchase_value,
       lower(device_id) AS device_id,
       lower(regexp_replace(source, '^@WS+|@WS+$', '', 'g')) AS source,
       lower(regexp_replace(browser, '^@WS+|@WS+$', '', 'g')) AS browser,
       lower(regexp_replace(sex, '^@WS+|@WS+$', '', 'g')) AS sex,
       age, ip_address, class,
       date_diff('microsecond', signup_time, purchase_time) / 3600000000.0 AS time_since_signup_hours,
       CAST(hour(purchase_time) AS INTEGER) AS hour_of_day,
       dayname(purchase_time) AS day_of_week,
       CAST(purchase_time AS DATE) AS purchase_day
FROM dedup
