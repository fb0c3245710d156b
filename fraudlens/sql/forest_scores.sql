-- with: clean
WITH RECURSIVE @FOREST_WALK
SELECT purchase_id, probability, CAST(CASE WHEN probability > 0.5 THEN 1 ELSE 0 END AS INTEGER) AS prediction
FROM scores
