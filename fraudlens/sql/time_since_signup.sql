-- with: clean
SELECT purchase_id, user_id, time_since_signup_hours FROM clean
