SELECT purchase_id, ip_address, @IP(ip_address) AS ip_int FROM purchases
