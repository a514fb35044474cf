-- uses: tag_holiday_sales
-- Dollars per holiday and sale year.
SELECT holiday, CAST(year(sale_date) AS INTEGER) AS year, sum(sale_dollars) AS total_dollars
FROM tag_holiday_sales WHERE holiday IS NOT NULL GROUP BY 1, 2
