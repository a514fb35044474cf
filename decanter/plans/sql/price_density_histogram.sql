-- uses: price_percentiles
-- 49-bin density histograms on [0, p99].
WITH long AS (
  UNPIVOT (SELECT bottle_cost, bottle_retail, bottle_ml FROM clean_sales)
  ON bottle_cost, bottle_retail, bottle_ml INTO NAME measure VALUE v
),
caps AS (SELECT measure, value AS cap FROM price_percentiles WHERE prob = 0.99 AND value > 0),
binned AS (
  SELECT l.measure, least(CAST(floor(l.v / (c.cap / 49.0)) AS INTEGER), 48) AS bin
  FROM long l JOIN caps c USING (measure)
  WHERE l.v >= 0 AND l.v <= c.cap
),
counts AS (SELECT measure, bin, count(*) AS n FROM binned GROUP BY ALL),
grid AS (SELECT measure, cap, CAST(unnest(range(0, 49)) AS INTEGER) AS bin FROM caps),
full_grid AS (
  SELECT g.measure, g.bin, g.cap, coalesce(c.n, 0) AS n
  FROM grid g LEFT JOIN counts c USING (measure, bin)
)
SELECT measure, bin, bin * (cap / 49.0) AS lower,
       CASE WHEN bin = 48 THEN cap ELSE (bin + 1) * (cap / 49.0) END AS upper,
       CAST(n AS BIGINT) AS n,
       n / (sum(n) OVER (PARTITION BY measure) * (cap / 49.0)) AS density
FROM full_grid
