-- uses: clean_sales
-- Earliest and latest sale date.
SELECT min(sale_date) AS earliest_date, max(sale_date) AS latest_date FROM clean_sales
