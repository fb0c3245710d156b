-- with: enriched
SELECT country, count(*) AS rows, avg(class::DOUBLE) AS fraud_rate FROM enriched GROUP BY country
