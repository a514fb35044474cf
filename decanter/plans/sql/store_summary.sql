-- uses: clean_sales
-- Per Marlow store: transactions, dollars, bottles, litres, first and last date.
SELECT store_name, count(invoice_id) AS n_transactions, sum(sale_dollars) AS total_dollars,
       CAST(sum(bottles_sold) AS BIGINT) AS total_bottles, sum(volume_liters) AS total_liters,
       min(sale_date) AS first_date, max(sale_date) AS last_date
FROM clean_sales WHERE upper(county) = 'MARLOW' AND store_name IS NOT NULL GROUP BY store_name
