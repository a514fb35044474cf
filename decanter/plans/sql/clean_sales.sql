-- uses: typed_located
-- Clean sales: valid positive lines, one per invoice_id (smallest row column by column, NULL last).
SELECT * EXCLUDE (rn, raw_sale_date) FROM (
  SELECT *, row_number() OVER (
      PARTITION BY invoice_id
      ORDER BY sale_date NULLS LAST, store_id NULLS LAST, store_name NULLS LAST, address NULLS LAST,
               city NULLS LAST, zip_code NULLS LAST, store_location NULLS LAST, county NULLS LAST,
               category_id NULLS LAST, category_name NULLS LAST, vendor_id NULLS LAST,
               vendor_name NULLS LAST, item_id NULLS LAST, item_name NULLS LAST, pack NULLS LAST,
               bottle_ml NULLS LAST, bottle_cost NULLS LAST, bottle_retail NULLS LAST,
               bottles_sold NULLS LAST, sale_dollars NULLS LAST, volume_liters NULLS LAST) AS rn
  FROM typed_located
  WHERE sale_dollars > 0 AND bottles_sold > 0 AND invoice_id IS NOT NULL
    AND sale_date IS NOT NULL AND store_id IS NOT NULL
)
WHERE rn = 1
