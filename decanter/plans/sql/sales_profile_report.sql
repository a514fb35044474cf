-- uses: describe_sales_columns, date_extent
-- Measure summaries with the date extent on every row.
SELECT d.*, e.earliest_date, e.latest_date FROM describe_sales_columns d, date_extent e
