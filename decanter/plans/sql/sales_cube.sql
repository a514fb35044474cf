-- uses: clean_sales
-- Totals for every subset of year, county, category and vendor.
WITH s AS (SELECT * REPLACE (upper(county) AS county), CAST(year(sale_date) AS INTEGER) AS yr FROM clean_sales)
SELECT concat_ws(',', CASE WHEN grouping(yr) = 0 THEN 'year' END, CASE WHEN grouping(county) = 0 THEN 'county' END,
                 CASE WHEN grouping(category_name) = 0 THEN 'category_name' END,
                 CASE WHEN grouping(vendor_name) = 0 THEN 'vendor_name' END) AS grouped_by,
       yr AS year, county, category_name, vendor_name, count(*) AS n_lines, count(DISTINCT store_id) AS n_stores,
       CAST(sum(bottles_sold) AS BIGINT) AS total_bottles, sum(sale_dollars) AS total_dollars,
       sum(volume_liters) AS total_liters
FROM s GROUP BY CUBE (yr, county, category_name, vendor_name)
