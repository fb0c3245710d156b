-- with: ranges_ok
SELECT lower_bound_ip_int, upper_bound_ip_int, country FROM ranges_ok
