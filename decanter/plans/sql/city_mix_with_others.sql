-- uses: clean_sales
-- Leading cities: five best of the ten leading items, plus Others for the rest of those ten.
WITH ti AS (
  SELECT item_name FROM clean_sales WHERE item_name IS NOT NULL GROUP BY item_name
  ORDER BY sum(bottles_sold) DESC, item_name LIMIT 10
),
tc AS (
  SELECT city FROM clean_sales WHERE city IS NOT NULL GROUP BY city
  ORDER BY sum(bottles_sold) DESC, city LIMIT 6
),
kept AS (
  SELECT city, item_name, sum(bottles_sold) AS total_bottles FROM clean_sales
  WHERE item_name IN (SELECT item_name FROM ti) AND city IN (SELECT city FROM tc)
  GROUP BY city, item_name
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY city ORDER BY total_bottles DESC, item_name) AS rn,
         sum(total_bottles) OVER (PARTITION BY city) AS city_total
  FROM kept
),
mix AS (
  SELECT city, CASE WHEN rn <= 5 THEN item_name ELSE 'Others' END AS item_name,
         sum(total_bottles) AS total_bottles, any_value(city_total) AS city_total
  FROM ranked GROUP BY 1, 2
)
SELECT city, item_name, CAST(total_bottles AS BIGINT) AS total_bottles,
       100.0 * total_bottles / city_total AS share_pct
FROM mix WHERE item_name <> 'Others' OR total_bottles > 0
