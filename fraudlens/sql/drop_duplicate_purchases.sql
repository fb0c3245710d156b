-- with: dedup
SELECT * FROM dedup
