-- uses: clean_sales
-- Vendor numbers seen under more than one vendor name.
WITH per_name AS (
  SELECT vendor_id, vendor_name, min(sale_date) AS first_date, max(sale_date) AS last_date,
         count(*) AS n_lines, CAST(sum(bottles_sold) AS BIGINT) AS total_bottles,
         sum(sale_dollars) AS total_dollars
  FROM clean_sales WHERE vendor_id IS NOT NULL AND vendor_name IS NOT NULL GROUP BY 1, 2
)
SELECT vendor_id, vendor_name, n_names, first_date, last_date, n_lines, total_bottles, total_dollars
FROM (SELECT *, count(*) OVER (PARTITION BY vendor_id) AS n_names FROM per_name)
WHERE n_names > 1
