-- with: enriched
WITH v AS (SELECT class, time_since_signup_hours AS v FROM enriched WHERE time_since_signup_hours IS NOT NULL),
s AS (
  SELECT class, count(*) AS n, stddev_samp(v) AS sd, min(v) AS lo, max(v) AS hi FROM v GROUP BY class
  HAVING count(*) >= 2 AND stddev_samp(v) > 0
), g AS (
  SELECT class, n, sd * pow(n::DOUBLE, -0.2) AS h, lo, hi FROM s
), grid AS (
  SELECT class, n, h, p.point::INTEGER AS point,
         (lo - 3 * h) + p.point * ((hi - lo + 6 * h) / 199.0) AS x
  FROM g CROSS JOIN range(200) p(point)
)
SELECT grid.class, grid.point, grid.x,
       sum(exp(-0.5 * ((grid.x - v.v) / grid.h) ^ 2) / sqrt(2 * pi())) / (grid.n * grid.h) AS density
FROM grid JOIN v USING (class)
GROUP BY grid.class, grid.point, grid.x, grid.n, grid.h
