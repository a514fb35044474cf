-- uses: county_metrics
-- Ten equal-width bins between the minimum and maximum of each county metric.
WITH long AS (
  UNPIVOT (SELECT county, CAST(n_stores AS DOUBLE) AS n_stores, sales_per_store_musd,
                  liters_per_person, yearly_sales_musd FROM county_metrics)
  ON n_stores, sales_per_store_musd, liters_per_person, yearly_sales_musd
  INTO NAME metric VALUE value
),
b AS (SELECT metric, min(value) AS lo, max(value) AS hi FROM long WHERE value IS NOT NULL GROUP BY metric),
binned AS (
  SELECT l.metric, CASE WHEN b.hi = b.lo THEN 0
                        ELSE least(greatest(CAST(floor((l.value - b.lo) / ((b.hi - b.lo) / 10.0)) AS INTEGER), 0), 9) END AS bin
  FROM long l JOIN b USING (metric) WHERE l.value IS NOT NULL
),
counts AS (SELECT metric, bin, count(*) AS n FROM binned GROUP BY ALL),
grid AS (
  SELECT metric, lo, hi, CAST(unnest(range(0, CASE WHEN hi = lo THEN 1 ELSE 10 END)) AS INTEGER) AS bin FROM b
)
SELECT g.metric, g.bin,
       CASE WHEN g.hi = g.lo THEN g.lo ELSE g.lo + g.bin * ((g.hi - g.lo) / 10.0) END AS lower,
       CASE WHEN g.hi = g.lo OR g.bin = 9 THEN g.hi ELSE g.lo + (g.bin + 1) * ((g.hi - g.lo) / 10.0) END AS upper,
       CAST(coalesce(c.n, 0) AS BIGINT) AS n
FROM grid g LEFT JOIN counts c USING (metric, bin)
