-- with: clean
WITH RECURSIVE @FOREST_WALK
SELECT purchase_id, rank AS step, feature, contribution,
       (SELECT base_value FROM base) + coalesce(sum(contribution) OVER (PARTITION BY purchase_id ORDER BY rank
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0.0) AS start,
       (SELECT base_value FROM base) + sum(contribution) OVER (PARTITION BY purchase_id ORDER BY rank
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS "end"
FROM ordered
