-- uses: clean_sales
-- Clean sales.
SELECT * FROM clean_sales
