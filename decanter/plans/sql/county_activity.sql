-- Line count and gallons per upper-cased county over the whole raw extract.
SELECT upper(county) AS county, count(invoice_id) AS order_count,
       coalesce(sum(volume_gallons), 0) AS total_gallons
FROM invoice_lines WHERE county IS NOT NULL GROUP BY upper(county)
