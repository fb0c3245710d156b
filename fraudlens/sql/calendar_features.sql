-- with: clean
SELECT purchase_id, hour_of_day, day_of_week, purchase_day FROM clean
