SELECT *, coalesce(@IP(ip_address), -1) AS ip_int FROM clean
