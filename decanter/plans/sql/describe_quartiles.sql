-- uses: clean_sales
-- Summary with exact interpolated quartiles of cost, retail price and volume.
WITH long AS (
  UNPIVOT (SELECT bottle_cost, bottle_retail, bottle_ml FROM clean_sales)
  ON bottle_cost, bottle_retail, bottle_ml INTO NAME measure VALUE v
)
SELECT measure, CAST(count(v) AS BIGINT) AS n, avg(v) AS mean, stddev_samp(v) AS stddev,
       min(v) AS min_value, quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50,
       quantile_cont(v, 0.75) AS p75, max(v) AS max_value
FROM long GROUP BY measure
