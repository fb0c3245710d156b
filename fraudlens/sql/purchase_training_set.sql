-- with: enriched
SELECT purchase_id, purchase_value, age, time_since_signup_hours, hour_of_day, day_of_week, country, source,
       browser, sex, class
FROM enriched
WHERE purchase_value IS NOT NULL AND age IS NOT NULL AND time_since_signup_hours IS NOT NULL
  AND hour_of_day IS NOT NULL AND day_of_week IS NOT NULL AND country IS NOT NULL AND source IS NOT NULL
  AND browser IS NOT NULL AND sex IS NOT NULL AND class IS NOT NULL
