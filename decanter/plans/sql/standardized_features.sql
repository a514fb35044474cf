-- uses: clean_sales
-- Per-year z-scores (population stddev) of the four model inputs.
WITH r AS (
  SELECT invoice_id, CAST(year(sale_date) AS INTEGER) AS year, bottle_retail,
         CAST(pack AS DOUBLE) AS pack, bottle_ml, CAST(bottles_sold AS DOUBLE) AS bottles_sold, sale_dollars
  FROM clean_sales
  WHERE year(sale_date) IN (2018, 2020, 2022) AND bottle_retail IS NOT NULL AND pack IS NOT NULL
    AND bottle_ml IS NOT NULL AND bottles_sold IS NOT NULL AND sale_dollars IS NOT NULL
),
s AS (
  SELECT *, avg(bottle_retail) OVER w AS m1, stddev_pop(bottle_retail) OVER w AS s1,
         avg(pack) OVER w AS m2, stddev_pop(pack) OVER w AS s2,
         avg(bottle_ml) OVER w AS m3, stddev_pop(bottle_ml) OVER w AS s3,
         avg(bottles_sold) OVER w AS m4, stddev_pop(bottles_sold) OVER w AS s4
  FROM r WINDOW w AS (PARTITION BY year)
)
SELECT invoice_id, year,
       CASE WHEN s1 > 0 THEN (bottle_retail - m1) / s1 ELSE 0 END AS z_bottle_retail,
       CASE WHEN s2 > 0 THEN (pack - m2) / s2 ELSE 0 END AS z_pack,
       CASE WHEN s3 > 0 THEN (bottle_ml - m3) / s3 ELSE 0 END AS z_bottle_ml,
       CASE WHEN s4 > 0 THEN (bottles_sold - m4) / s4 ELSE 0 END AS z_bottles_sold,
       sale_dollars
FROM s
