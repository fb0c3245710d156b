-- with: enriched
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY fraud_rate DESC, country) AS INTEGER) AS rank, country, fraud_rate
  FROM (SELECT country, avg(class::DOUBLE) AS fraud_rate FROM enriched GROUP BY country))
WHERE rank <= 10
