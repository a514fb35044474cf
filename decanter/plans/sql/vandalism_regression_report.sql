-- uses: county_activity, latest_county_ewma
-- Two-feature least squares of vandalism on totals and on latest moving averages.
WITH o AS (SELECT DISTINCT upper(county) AS county, incidents FROM vandalism_counts),
feats AS (
  SELECT 'totals' AS model, county, CAST(order_count AS DOUBLE) AS f1, total_gallons AS f2 FROM county_activity
  UNION ALL
  SELECT 'ewma', county, ewma_orders, ewma_gallons FROM latest_county_ewma
),
j AS (
  SELECT f.model, f.county, f.f1, f.f2, o.incidents,
         CASE WHEN row_number() OVER (PARTITION BY f.model ORDER BY f.county, o.incidents) <= 60
              THEN 'train' ELSE 'test' END AS split
  FROM feats f JOIN o USING (county)
),
s AS (
  SELECT model, avg(f1) AS m1, avg(f2) AS m2, avg(incidents) AS my,
         var_pop(f1) AS s11, var_pop(f2) AS s22, covar_pop(f1, f2) AS s12,
         covar_pop(f1, incidents) AS s1y, covar_pop(f2, incidents) AS s2y
  FROM j WHERE split = 'train' GROUP BY model
),
w AS (
  SELECT model, (s1y * s22 - s2y * s12) / (s11 * s22 - s12 * s12) AS w1,
         (s2y * s11 - s1y * s12) / (s11 * s22 - s12 * s12) AS w2, m1, m2, my
  FROM s
)
SELECT j.model, CAST(count(*) FILTER (WHERE split = 'train') AS INTEGER) AS n_train,
       CAST(count(*) FILTER (WHERE split = 'test') AS INTEGER) AS n_test,
       any_value(w.w1) AS w1, any_value(w.w2) AS w2,
       any_value(w.my - w.w1 * w.m1 - w.w2 * w.m2) AS b,
       avg(power(j.incidents - (w.w1 * j.f1 + w.w2 * j.f2 + (w.my - w.w1 * w.m1 - w.w2 * w.m2)), 2))
         FILTER (WHERE split = 'test') AS test_mse
FROM j JOIN w USING (model) GROUP BY j.model
