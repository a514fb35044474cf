-- uses: clean_sales
-- Count, mean, sample stddev, central moments and p99 of cost, retail price and volume.
WITH long AS (
  UNPIVOT (SELECT bottle_cost, bottle_retail, bottle_ml FROM clean_sales)
  ON bottle_cost, bottle_retail, bottle_ml INTO NAME measure VALUE v
),
m AS (SELECT measure, avg(v) AS mu FROM long GROUP BY measure)
SELECT l.measure, count(*) AS n, any_value(m.mu) AS mean, stddev_samp(l.v) AS stddev,
       avg(power(l.v - m.mu, 2)) AS m2, avg(power(l.v - m.mu, 3)) AS m3,
       avg(power(l.v - m.mu, 4)) AS m4, quantile_cont(l.v, 0.99) AS cap
FROM long l JOIN m USING (measure) GROUP BY l.measure
