-- with: clean
WITH RECURSIVE @FOREST_WALK
SELECT c.feature, m.rank AS feature_rank, c.purchase_id, c.value, c.contribution
FROM contrib c JOIN mean_abs m USING (feature) WHERE m.rank <= 20
