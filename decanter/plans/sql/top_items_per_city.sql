-- uses: city_item_totals
-- Five best-selling items per city.
SELECT city, rank, item_name, total_bottles FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY city ORDER BY total_bottles DESC, item_name) AS INTEGER) AS rank
  FROM city_item_totals WHERE city IS NOT NULL AND item_name IS NOT NULL)
WHERE rank <= 5
