-- with: enriched
SELECT 'enriched_purchases' AS table_name, count(*) AS rows, 20 AS columns FROM enriched
UNION ALL
SELECT 'user_features', count(DISTINCT user_id), 18 FROM enriched
UNION ALL
SELECT 'card_transactions', count(*), 32 FROM card_transactions
