-- uses: holiday_calendar
-- Clean sales lines of 2018-2024 tagged with their holiday window.
SELECT s.invoice_id, s.sale_date, s.sale_dollars, c.holiday
FROM clean_sales s LEFT JOIN holiday_calendar c ON c.day = s.sale_date
WHERE year(s.sale_date) BETWEEN 2018 AND 2024
