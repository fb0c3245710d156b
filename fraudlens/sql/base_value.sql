WITH roots AS (SELECT DISTINCT tree, value FROM forest_nodes WHERE node = 0)
SELECT avg(value) AS base_value FROM roots
