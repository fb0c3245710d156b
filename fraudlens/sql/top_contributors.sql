-- with: clean
WITH RECURSIVE @FOREST_WALK
SELECT purchase_id, rank, feature, value, contribution FROM ordered WHERE rank <= 5
