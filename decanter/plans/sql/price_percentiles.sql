-- uses: clean_sales
-- Exact interpolated percentiles of cost, retail price and volume.
WITH long AS (
  UNPIVOT (SELECT bottle_cost, bottle_retail, bottle_ml FROM clean_sales)
  ON bottle_cost, bottle_retail, bottle_ml INTO NAME measure VALUE v
),
q AS (
  SELECT measure, quantile_cont(v, [0.25, 0.5, 0.75, 0.99]) AS qs FROM long GROUP BY measure
)
SELECT measure, unnest([0.25, 0.5, 0.75, 0.99]) AS prob, unnest(qs) AS value FROM q
