-- uses: store_fills
-- Raw lines with missing locations filled from the store's fill value; unfilled missing ones NULL.
SELECT r.invoice_id, r.sale_date, r.store_id, r.store_name, r.address, r.city, r.zip_code,
       CASE WHEN trim(r.store_location) <> '' THEN r.store_location ELSE f.fill_location END
         AS store_location,
       r.county_id, r.county, r.category_id, r.category_name, r.vendor_id, r.vendor_name,
       r.item_id, r.item_name, r.pack, r.bottle_ml, r.bottle_cost, r.bottle_retail,
       r.bottles_sold, r.sale_dollars, r.volume_liters, r.volume_gallons
FROM invoice_lines r
LEFT JOIN store_fills f ON f.store_name = r.store_name
