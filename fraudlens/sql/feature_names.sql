-- with: enriched
WITH @TRAINING_ROWS
SELECT * FROM (VALUES (0, 'numeric__purchase_value'), (1, 'numeric__age'), (2, 'numeric__time_since_signup_hours'),
                      (3, 'numeric__hour_of_day')) t(slot, name)
UNION ALL
SELECT slot + 4, 'categorical__' || CASE c WHEN 1 THEN 'day_of_week' WHEN 2 THEN 'country' WHEN 3 THEN 'source'
                                     WHEN 4 THEN 'browser' ELSE 'sex' END || '_' || level
FROM levels
