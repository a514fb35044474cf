-- uses: clean_sales
-- Dollars per year and month, 2018 to 2024.
SELECT CAST(year(sale_date) AS INTEGER) AS year, CAST(month(sale_date) AS INTEGER) AS month,
       sum(sale_dollars) AS total_dollars
FROM clean_sales WHERE year(sale_date) BETWEEN 2018 AND 2024 GROUP BY 1, 2
