-- uses: located_lines
-- Located lines in the clean layout with dates parsed and city normalised, before any row is dropped.
SELECT invoice_id,
       sale_date AS raw_sale_date,
       CASE WHEN regexp_full_match(sale_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
              THEN CAST(try_strptime(sale_date, '%m/%d/%Y') AS DATE)
            WHEN regexp_full_match(sale_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN CAST(try_strptime(sale_date, '%Y-%m-%d') AS DATE)
            WHEN regexp_full_match(sale_date, '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}')
              THEN CAST(try_strptime(sale_date, '%Y/%m/%d') AS DATE)
       END AS sale_date,
       store_id, store_name, address, lower(trim(city)) AS city, zip_code, store_location,
       county, category_id, category_name, vendor_id, vendor_name, item_id, item_name, pack,
       bottle_ml, bottle_cost, bottle_retail, bottles_sold, sale_dollars, volume_liters
FROM located_lines
