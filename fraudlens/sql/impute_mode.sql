-- with: enriched
WITH m AS (
  SELECT (SELECT day_of_week FROM enriched WHERE day_of_week IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS dow,
         (SELECT country FROM enriched WHERE country IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS country,
         (SELECT source FROM enriched WHERE source IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS source,
         (SELECT browser FROM enriched WHERE browser IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS browser,
         (SELECT sex FROM enriched WHERE sex IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS sex
)
SELECT purchase_id, coalesce(day_of_week, m.dow) AS day_of_week, coalesce(enriched.country, m.country) AS country,
       coalesce(enriched.source, m.source) AS source, coalesce(enriched.browser, m.browser) AS browser,
       coalesce(enriched.sex, m.sex) AS sex
FROM enriched, m
