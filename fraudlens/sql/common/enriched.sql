SELECT purchase_id, user_id, signup_time, purchase_time, purchase_value, device_id, source, browser, sex,
       age, ip_address, class, time_since_signup_hours, hour_of_day, day_of_week, purchase_day,
       ip_int, lower_bound_ip_int, upper_bound_ip_int,
       CASE WHEN ip_int >= 0 AND ip_int <= upper_bound_ip_int THEN candidate_country ELSE 'Unknown' END AS country
FROM asof_rows
