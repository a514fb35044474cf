-- uses: clean_sales
-- Per category and year: bottles, weighted mean price and cost, markup, like-for-like price change.
WITH lines AS (SELECT *, CAST(year(sale_date) AS INTEGER) AS yr FROM clean_sales WHERE category_name IS NOT NULL
               AND item_id IS NOT NULL AND bottle_cost IS NOT NULL AND bottle_retail IS NOT NULL),
items AS (SELECT category_name, item_id, yr, sum(bottles_sold) AS b,
                 sum(bottles_sold * bottle_retail) / sum(bottles_sold) AS p FROM lines GROUP BY ALL),
changes AS (SELECT n.category_name, n.yr, sum(n.b * n.p) / nullif(sum(n.b * o.p), 0) AS price_ratio
            FROM items n JOIN items o ON o.category_name = n.category_name AND o.item_id = n.item_id AND o.yr = n.yr - 1
            GROUP BY ALL),
totals AS (SELECT category_name, yr, CAST(sum(bottles_sold) AS BIGINT) AS total_bottles,
                  sum(bottles_sold * bottle_retail) / sum(bottles_sold) AS mean_retail,
                  sum(bottles_sold * bottle_cost) / sum(bottles_sold) AS mean_cost FROM lines GROUP BY ALL)
SELECT category_name, yr AS year, total_bottles, mean_retail, mean_cost,
       mean_retail / nullif(mean_cost, 0) AS markup, price_ratio
FROM totals LEFT JOIN changes USING (category_name, yr)
