-- with: clean
SELECT user_id, count(DISTINCT device_id) AS unique_devices, count(DISTINCT browser) AS unique_browsers
FROM clean GROUP BY user_id
