-- uses: typed_located
-- Every located line that cleaning drops, labelled with the first rule it breaks.
WITH labelled AS (
  SELECT *,
         CASE WHEN NOT coalesce(sale_dollars > 0 AND bottles_sold > 0, false) THEN 'bad_amount'
              WHEN invoice_id IS NULL THEN 'missing_invoice'
              WHEN sale_date IS NULL THEN 'bad_date'
              WHEN store_id IS NULL THEN 'missing_store' END AS reason
  FROM typed_located
),
ranked AS (
  SELECT *, row_number() OVER (
      PARTITION BY invoice_id, reason IS NULL
      ORDER BY sale_date NULLS LAST, store_id NULLS LAST, store_name NULLS LAST, address NULLS LAST,
               city NULLS LAST, zip_code NULLS LAST, store_location NULLS LAST, county NULLS LAST,
               category_id NULLS LAST, category_name NULLS LAST, vendor_id NULLS LAST,
               vendor_name NULLS LAST, item_id NULLS LAST, item_name NULLS LAST, pack NULLS LAST,
               bottle_ml NULLS LAST, bottle_cost NULLS LAST, bottle_retail NULLS LAST,
               bottles_sold NULLS LAST, sale_dollars NULLS LAST, volume_liters NULLS LAST,
               raw_sale_date NULLS LAST) AS rn
  FROM labelled
)
SELECT invoice_id, raw_sale_date AS sale_date, store_id, store_name,
       coalesce(reason, 'duplicate') AS reason
FROM ranked
WHERE reason IS NOT NULL OR rn > 1
