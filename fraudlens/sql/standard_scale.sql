-- with: enriched
WITH @TRAINING_ROWS
SELECT purchase_id, (purchase_value - m_pv) / s_pv AS purchase_value, (age - m_age) / s_age AS age,
       (time_since_signup_hours - m_tssh) / s_tssh AS time_since_signup_hours, (hour_of_day - m_hod) / s_hod AS hour_of_day
FROM training_rows, stats
