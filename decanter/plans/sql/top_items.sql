-- uses: clean_sales
-- Ten items with the most bottles sold.
SELECT CAST(row_number() OVER (ORDER BY total_bottles DESC, item_name) AS INTEGER) AS rank, *
FROM (SELECT item_name, CAST(sum(bottles_sold) AS BIGINT) AS total_bottles,
             sum(sale_dollars) AS total_dollars
      FROM clean_sales WHERE item_name IS NOT NULL GROUP BY item_name)
ORDER BY total_bottles DESC, item_name LIMIT 10
