SELECT * FROM (
  SELECT @IP(lower_bound_ip_address) AS lower_bound_ip_int,
         @IP(upper_bound_ip_address) AS upper_bound_ip_int,
         country
  FROM ip_ranges)
WHERE lower_bound_ip_int IS NOT NULL AND upper_bound_ip_int IS NOT NULL
