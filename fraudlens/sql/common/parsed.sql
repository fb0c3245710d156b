SELECT purchase_id, user_id, @TS(signup_time) AS signup_time, @TS(purchase_time) AS purchase_time,
       purchase_value, device_id, source, browser, sex, age, ip_address, class
FROM purchases
