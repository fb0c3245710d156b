-- with: enriched
WITH @TRAINING_ROWS, size AS (SELECT count(*) AS k FROM levels)
SELECT t.purchase_id, t.class,
       list_concat([(t.purchase_value - m_pv) / s_pv, (t.age - m_age) / s_age,
                    (t.time_since_signup_hours - m_tssh) / s_tssh, (t.hour_of_day - m_hod) / s_hod],
                   list_transform(range((SELECT k FROM size)),
                                  lambda i: CASE WHEN list_contains(t.slots, i) THEN 1.0 ELSE 0.0 END)) AS features
FROM slotted t, stats
