SELECT DISTINCT ON (lower_bound_ip_int) lower_bound_ip_int, upper_bound_ip_int, country
FROM ranges_ok
ORDER BY lower_bound_ip_int, upper_bound_ip_int DESC, country
