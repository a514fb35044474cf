-- uses: clean_sales
-- Ten cities with the most bottles sold.
SELECT CAST(row_number() OVER (ORDER BY total_bottles DESC, city) AS INTEGER) AS rank, *
FROM (SELECT city, CAST(sum(bottles_sold) AS BIGINT) AS total_bottles,
             sum(sale_dollars) AS total_dollars
      FROM clean_sales WHERE city IS NOT NULL GROUP BY city)
ORDER BY total_bottles DESC, city LIMIT 10
