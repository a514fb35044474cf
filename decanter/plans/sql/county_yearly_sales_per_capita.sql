-- uses: clean_sales, clean_population
-- Dollars and litres per resident per county and year, 2014-2023.
WITH y AS (
  SELECT upper(county) AS county, CAST(year(sale_date) AS INTEGER) AS year,
         sum(sale_dollars) AS total_dollars, sum(volume_liters) AS total_liters
  FROM clean_sales
  WHERE sale_date BETWEEN DATE '2014-01-01' AND DATE '2023-12-31' AND county IS NOT NULL
  GROUP BY 1, 2
)
SELECT y.county, y.year, p.population, y.total_dollars, y.total_liters,
       CASE WHEN p.population <> 0 THEN y.total_dollars / p.population END AS dollars_per_person,
       CASE WHEN p.population <> 0 THEN y.total_liters / p.population END AS liters_per_person
FROM y JOIN clean_population p USING (county)
