-- uses: clean_sales
-- Reorder gaps of each store and item bought on two days or more.
WITH stores AS (SELECT store_id, max(sale_date) AS store_last_date FROM clean_sales GROUP BY store_id),
pairs AS (SELECT store_id, item_id, count(DISTINCT sale_date) AS n_days, max(sale_date) AS last_date,
                 date_diff('day', min(sale_date), max(sale_date)) / (count(DISTINCT sale_date) - 1) AS mean_gap,
                 sum(bottles_sold) / count(DISTINCT sale_date) AS bottles_per_day
          FROM clean_sales WHERE item_id IS NOT NULL GROUP BY store_id, item_id HAVING count(DISTINCT sale_date) > 1)
SELECT store_id, item_id, n_days, last_date, mean_gap, bottles_per_day,
       date_diff('day', last_date, (SELECT max(sale_date) FROM clean_sales)) - mean_gap AS days_late, store_last_date
FROM pairs JOIN stores USING (store_id)
