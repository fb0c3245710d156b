-- with: enriched
WITH m AS (
  SELECT median(purchase_value) AS m_pv, median(age::DOUBLE) AS m_age, median(time_since_signup_hours) AS m_tssh,
         median(hour_of_day::DOUBLE) AS m_hod
  FROM enriched
)
SELECT purchase_id, coalesce(purchase_value, m_pv) AS purchase_value, coalesce(age::DOUBLE, m_age) AS age,
       coalesce(time_since_signup_hours, m_tssh) AS time_since_signup_hours,
       coalesce(hour_of_day::DOUBLE, m_hod) AS hour_of_day
FROM enriched, m
