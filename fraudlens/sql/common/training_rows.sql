training_rows AS (
  SELECT purchase_id, purchase_value, age, time_since_signup_hours, hour_of_day, day_of_week, country, source,
         browser, sex, class
  FROM enriched
  WHERE purchase_value IS NOT NULL AND age IS NOT NULL AND time_since_signup_hours IS NOT NULL
    AND hour_of_day IS NOT NULL AND day_of_week IS NOT NULL AND country IS NOT NULL AND source IS NOT NULL
    AND browser IS NOT NULL AND sex IS NOT NULL AND class IS NOT NULL
),
stats AS (
  SELECT avg(purchase_value) AS m_pv, coalesce(nullif(stddev_pop(purchase_value), 0), 1) AS s_pv,
         avg(age::DOUBLE) AS m_age, coalesce(nullif(stddev_pop(age::DOUBLE), 0), 1) AS s_age,
         avg(time_since_signup_hours) AS m_tssh, coalesce(nullif(stddev_pop(time_since_signup_hours), 0), 1) AS s_tssh,
         avg(hour_of_day::DOUBLE) AS m_hod, coalesce(nullif(stddev_pop(hour_of_day::DOUBLE), 0), 1) AS s_hod
  FROM training_rows
),
levels AS (
  SELECT c, level, CAST(row_number() OVER (ORDER BY c, level) - 1 AS INTEGER) AS slot FROM (
    SELECT DISTINCT 1 AS c, day_of_week AS level FROM training_rows
    UNION ALL SELECT DISTINCT 2, country FROM training_rows
    UNION ALL SELECT DISTINCT 3, source FROM training_rows
    UNION ALL SELECT DISTINCT 4, browser FROM training_rows
    UNION ALL SELECT DISTINCT 5, sex FROM training_rows)
),
slotted AS (
  SELECT t.purchase_id, t.class, t.purchase_value, t.age, t.time_since_signup_hours, t.hour_of_day,
         list_sort([l1.slot, l2.slot, l3.slot, l4.slot, l5.slot]) AS slots
  FROM training_rows t
  JOIN levels l1 ON l1.c = 1 AND l1.level = t.day_of_week
  JOIN levels l2 ON l2.c = 2 AND l2.level = t.country
  JOIN levels l3 ON l3.c = 3 AND l3.level = t.source
  JOIN levels l4 ON l4.c = 4 AND l4.level = t.browser
  JOIN levels l5 ON l5.c = 5 AND l5.level = t.sex
)
