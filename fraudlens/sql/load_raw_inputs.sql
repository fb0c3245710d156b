SELECT 'purchases' AS input_name, count(*) AS rows, 12 AS columns FROM purchases
UNION ALL SELECT 'ip_ranges', count(*), 3 FROM ip_ranges
UNION ALL SELECT 'card_transactions', count(*), 32 FROM card_transactions
