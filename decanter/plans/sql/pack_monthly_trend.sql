-- uses: clean_sales
-- Monthly bottles in packs of 6, 12 and 48 for 2013, 2017 and 2021.
SELECT CAST(year(sale_date) AS INTEGER) AS year, CAST(month(sale_date) AS INTEGER) AS month, pack,
       CAST(sum(bottles_sold) AS BIGINT) AS total_bottles
FROM clean_sales
WHERE year(sale_date) IN (2013, 2017, 2021) AND pack IN (6, 12, 48)
GROUP BY 1, 2, 3
