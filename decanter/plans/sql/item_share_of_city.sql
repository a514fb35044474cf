-- uses: city_item_totals
-- Each item's percentage of its city's bottles.
SELECT city, item_name, total_bottles, city_total,
       CASE WHEN city_total <> 0 THEN 100.0 * total_bottles / city_total END AS share_pct
FROM (SELECT *, CAST(sum(total_bottles) OVER (PARTITION BY city) AS BIGINT) AS city_total
      FROM city_item_totals WHERE city IS NOT NULL AND item_name IS NOT NULL)
