-- uses: clean_sales
-- Ten vendors with the most bottles sold.
SELECT CAST(row_number() OVER (ORDER BY total_bottles DESC, vendor_name) AS INTEGER) AS rank, *
FROM (SELECT vendor_name, CAST(sum(bottles_sold) AS BIGINT) AS total_bottles,
             sum(sale_dollars) AS total_dollars
      FROM clean_sales WHERE vendor_name IS NOT NULL GROUP BY vendor_name)
ORDER BY total_bottles DESC, vendor_name LIMIT 10
