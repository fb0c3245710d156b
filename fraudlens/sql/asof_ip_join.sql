-- with: asof_rows
SELECT purchase_id, ip_int, lower_bound_ip_int, upper_bound_ip_int, candidate_country AS country FROM asof_rows
