-- uses: feature_rate_pairs
-- Stores inside the Tukey fences of both the feature and the rate, per pair.
WITH q AS (
  SELECT feature, metric, quantile_cont(x, [0.25, 0.75]) AS qx, quantile_cont(y, [0.25, 0.75]) AS qy
  FROM feature_rate_pairs GROUP BY ALL
),
f AS (
  SELECT feature, metric,
         least(qx[1] - 1.5 * (qx[2] - qx[1]), 0) AS x_lo, greatest(qx[2] + 1.5 * (qx[2] - qx[1]), 1) AS x_hi,
         qy[1] - 1.5 * (qy[2] - qy[1]) AS y_lo, qy[2] + 1.5 * (qy[2] - qy[1]) AS y_hi
  FROM q
)
SELECT p.feature, p.metric, p.store_name, p.x, p.y
FROM feature_rate_pairs p JOIN f USING (feature, metric)
WHERE p.x BETWEEN f.x_lo AND f.x_hi AND p.y BETWEEN f.y_lo AND f.y_hi
