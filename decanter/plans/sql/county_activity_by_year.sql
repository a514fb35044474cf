-- uses: typed_invoice_lines
-- Line count and gallons per county and year over dated raw lines.
SELECT upper(county) AS county, CAST(year(sale_date) AS INTEGER) AS year, count(invoice_id) AS order_count,
       coalesce(sum(volume_gallons), 0) AS total_gallons
FROM typed_invoice_lines WHERE county IS NOT NULL AND sale_date IS NOT NULL GROUP BY 1, 2
