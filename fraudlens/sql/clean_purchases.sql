-- with: clean
SELECT * FROM clean
