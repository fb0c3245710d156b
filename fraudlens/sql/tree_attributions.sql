-- with: clean
WITH RECURSIVE @FOREST_WALK
SELECT purchase_id, feature, contribution FROM contrib
