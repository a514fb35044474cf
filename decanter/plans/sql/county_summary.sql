-- uses: clean_sales
-- Per county 2014-2023: distinct stores, dollars, litres, and both per year over ten years.
SELECT upper(county) AS county, CAST(count(DISTINCT store_name) AS BIGINT) AS n_stores,
       sum(sale_dollars) AS total_dollars, sum(volume_liters) AS total_liters,
       sum(sale_dollars) / 10 AS dollars_per_year, sum(volume_liters) / 10 AS liters_per_year
FROM clean_sales
WHERE sale_date BETWEEN DATE '2014-01-01' AND DATE '2023-12-31' AND county IS NOT NULL
GROUP BY upper(county)
