-- with: clean
SELECT purchase_id, user_id, purchase_time,
       date_diff('microsecond',
                 lag(purchase_time) OVER (PARTITION BY user_id ORDER BY purchase_time, purchase_id),
                 purchase_time) / 1000000.0 AS gap_seconds
FROM clean WHERE purchase_time IS NOT NULL
UNION ALL
SELECT purchase_id, user_id, purchase_time, NULL::DOUBLE FROM clean WHERE purchase_time IS NULL
