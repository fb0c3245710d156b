-- with: parsed
SELECT purchase_id, user_id, signup_time, purchase_time FROM parsed
