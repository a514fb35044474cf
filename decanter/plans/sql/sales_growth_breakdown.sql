-- uses: clean_sales
-- Yearly change of each county's dollars by opened and closed stores, prices and volume.
WITH lines AS (SELECT upper(county) AS county, CAST(year(sale_date) AS INTEGER) AS y, store_id, item_id, bottles_sold, sale_dollars
               FROM clean_sales WHERE county IS NOT NULL AND item_id IS NOT NULL),
stores AS (SELECT county, y, store_id, sum(sale_dollars) AS d FROM lines GROUP BY ALL),
items AS (SELECT county, y, store_id, item_id, sum(bottles_sold) AS b, sum(sale_dollars) / sum(bottles_sold) AS p FROM lines GROUP BY ALL),
changes AS (SELECT coalesce(n.county, o.county) AS county, coalesce(n.y, o.y + 1) AS y,
                   coalesce(sum(o.d), 0) AS previous_dollars, coalesce(sum(n.d), 0) AS dollars,
                   coalesce(sum(n.d) FILTER (o.d IS NULL), 0) AS opened, -coalesce(sum(o.d) FILTER (n.d IS NULL), 0) AS closed
            FROM stores n FULL JOIN stores o ON o.county = n.county AND o.store_id = n.store_id AND o.y = n.y - 1 GROUP BY ALL),
prices AS (SELECT n.county, n.y, sum(n.b * (n.p - o.p)) AS price
           FROM items n JOIN items o ON o.county = n.county AND o.store_id = n.store_id AND o.item_id = n.item_id AND o.y = n.y - 1
           GROUP BY ALL)
SELECT county, y AS year, previous_dollars, dollars, opened, closed, coalesce(price, 0) AS price,
       dollars - previous_dollars - opened - closed - coalesce(price, 0) AS volume
FROM changes LEFT JOIN prices USING (county, y)
WHERE y > (SELECT min(y) FROM lines) AND y <= (SELECT max(y) FROM lines)
