-- with: enriched
SELECT class, median(time_since_signup_hours) AS median_hours FROM enriched GROUP BY class
