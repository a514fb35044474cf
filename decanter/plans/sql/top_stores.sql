-- uses: clean_sales
-- Ten stores (name and city) with the most bottles sold.
SELECT CAST(row_number() OVER (ORDER BY total_bottles DESC, store_name, city) AS INTEGER) AS rank, *
FROM (SELECT store_name, city, CAST(sum(bottles_sold) AS BIGINT) AS total_bottles,
             sum(sale_dollars) AS total_dollars
      FROM clean_sales WHERE store_name IS NOT NULL AND city IS NOT NULL
      GROUP BY store_name, city)
ORDER BY total_bottles DESC, store_name, city LIMIT 10
