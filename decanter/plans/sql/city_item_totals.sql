-- uses: clean_sales
-- Bottles for every (city, item) pair.
SELECT city, item_name, CAST(sum(bottles_sold) AS BIGINT) AS total_bottles
FROM clean_sales GROUP BY city, item_name
