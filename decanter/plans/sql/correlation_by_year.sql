-- uses: clean_sales
-- Pearson correlation of every ordered pair of five measures for 2018, 2020 and 2022.
WITH rows_ AS (
  SELECT CAST(year(sale_date) AS INTEGER) AS year,
         CAST(bottles_sold AS DOUBLE) AS bottles_sold, bottle_retail, CAST(pack AS DOUBLE) AS pack,
         bottle_ml, sale_dollars
  FROM clean_sales
  WHERE year(sale_date) IN (2018, 2020, 2022) AND bottles_sold IS NOT NULL
    AND bottle_retail IS NOT NULL AND pack IS NOT NULL AND bottle_ml IS NOT NULL
    AND sale_dollars IS NOT NULL
),
long AS (
  SELECT year, row_number() OVER () AS rid, * EXCLUDE (year) FROM rows_
),
cols AS (UNPIVOT long ON bottles_sold, bottle_retail, pack, bottle_ml, sale_dollars INTO NAME c VALUE v),
pairs AS (
  SELECT a.year, a.c AS col_a, b.c AS col_b, count(*) AS n,
         covar_samp(a.v, b.v) AS cov, var_samp(a.v) AS va, var_samp(b.v) AS vb
  FROM cols a JOIN cols b ON a.rid = b.rid
  GROUP BY a.year, a.c, b.c
)
SELECT year, col_a, col_b,
       CASE WHEN n >= 2 AND va > 0 AND vb > 0 THEN
         CASE WHEN col_a = col_b THEN 1.0 ELSE greatest(-1.0, least(1.0, cov / sqrt(va * vb))) END
       END AS r
FROM pairs
