-- uses: feature_rate_pairs, bucket_labels
-- n, mean and sample stddev of each rate per feature bucket, empty buckets included.
WITH metrics AS (SELECT DISTINCT metric FROM (VALUES ('transactions_per_year'), ('dollars_per_year'),
                 ('liters_per_year'), ('dollars_per_transaction'), ('liters_per_transaction')) v(metric)),
grid AS (SELECT b.feature, m.metric, b.bucket, b.lo, b.hi FROM bucket_labels b, metrics m)
SELECT g.feature, g.metric, g.bucket, CAST(count(p.y) AS BIGINT) AS n, avg(p.y) AS mean,
       stddev_samp(p.y) AS stddev
FROM grid g LEFT JOIN feature_rate_pairs p
  ON p.feature = g.feature AND p.metric = g.metric AND p.x > g.lo AND p.x <= g.hi
GROUP BY g.feature, g.metric, g.bucket
