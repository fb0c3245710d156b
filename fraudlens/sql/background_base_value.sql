-- with: clean
WITH RECURSIVE @FOREST_WALK
SELECT count(*) AS rows, avg(probability) AS base_value FROM scores
