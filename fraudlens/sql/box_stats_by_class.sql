WITH v AS (SELECT Class, Amount AS v FROM card_transactions WHERE Amount IS NOT NULL AND lower(Amount::VARCHAR) NOT LIKE '%nan%'),
q AS (
  SELECT Class, count(*) AS rows, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
         quantile_cont(v, 0.75) AS q3
  FROM v GROUP BY Class
), f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT f.Class, f.rows, f.q1, f.median, f.q3,
       min(CASE WHEN v.v >= f.lo THEN v.v END) AS whisker_low,
       max(CASE WHEN v.v <= f.hi THEN v.v END) AS whisker_high,
       count(CASE WHEN v.v < f.lo OR v.v > f.hi THEN 1 END) AS outliers
FROM f JOIN v USING (Class)
GROUP BY f.Class, f.rows, f.q1, f.median, f.q3
