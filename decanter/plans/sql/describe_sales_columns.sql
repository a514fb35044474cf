-- uses: clean_sales
-- Count, mean, sample stddev, min and max of each numeric measure.
WITH long AS (
  UNPIVOT (SELECT CAST(pack AS DOUBLE) AS pack, bottle_ml, bottle_cost, bottle_retail,
                  CAST(bottles_sold AS DOUBLE) AS bottles_sold, sale_dollars, volume_liters
           FROM clean_sales)
  ON pack, bottle_ml, bottle_cost, bottle_retail, bottles_sold, sale_dollars, volume_liters
  INTO NAME measure VALUE v
)
SELECT measure, CAST(count(v) AS BIGINT) AS n, avg(v) AS mean, stddev_samp(v) AS stddev,
       min(v) AS min_value, max(v) AS max_value
FROM long GROUP BY measure
