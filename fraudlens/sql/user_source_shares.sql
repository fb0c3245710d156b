-- with: clean
SELECT user_id,
       avg(CASE WHEN source IS NOT NULL THEN (source = 'mobile')::DOUBLE END) AS share_mobile,
       avg(CASE WHEN source IS NOT NULL THEN (source = 'ads')::DOUBLE END) AS share_ads,
       avg(CASE WHEN source IS NOT NULL THEN (source = 'seo')::DOUBLE END) AS share_seo
FROM clean GROUP BY user_id
