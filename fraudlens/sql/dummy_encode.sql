-- with: enriched
WITH f AS (SELECT min(source) AS s, min(device_id) AS d, min(browser) AS b FROM enriched)
SELECT purchase_id, class, time_since_signup_hours, hour_of_day, purchase_value,
       list_sort(list_filter([CASE WHEN source <> f.s THEN 'source_' || source END,
                              CASE WHEN device_id <> f.d THEN 'device_id_' || device_id END,
                              CASE WHEN browser <> f.b THEN 'browser_' || browser END], lambda x: x IS NOT NULL)) AS dummies
FROM enriched, f
