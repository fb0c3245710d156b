SELECT k.*, r.lower_bound_ip_int, r.upper_bound_ip_int, r.country AS candidate_country
FROM keyed k ASOF LEFT JOIN ranges_counted r ON k.ip_int >= r.lower_bound_ip_int
