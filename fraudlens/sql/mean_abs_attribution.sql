-- with: clean
WITH RECURSIVE @FOREST_WALK
SELECT rank, feature, mean_abs FROM mean_abs WHERE rank <= 10
