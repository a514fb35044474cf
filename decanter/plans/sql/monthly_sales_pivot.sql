-- uses: monthly_sales
-- Months by year columns, empty cells 0.
SELECT month,
       coalesce(sum(total_dollars) FILTER (WHERE year = 2018), 0) AS y2018,
       coalesce(sum(total_dollars) FILTER (WHERE year = 2019), 0) AS y2019,
       coalesce(sum(total_dollars) FILTER (WHERE year = 2020), 0) AS y2020,
       coalesce(sum(total_dollars) FILTER (WHERE year = 2021), 0) AS y2021,
       coalesce(sum(total_dollars) FILTER (WHERE year = 2022), 0) AS y2022,
       coalesce(sum(total_dollars) FILTER (WHERE year = 2023), 0) AS y2023,
       coalesce(sum(total_dollars) FILTER (WHERE year = 2024), 0) AS y2024
FROM monthly_sales GROUP BY month
