-- uses: holiday_sales
-- Every holiday and calendar year with its total, 0 where there is none.
SELECT p.holiday, p.year, coalesce(h.total_dollars, 0) AS total_dollars
FROM (SELECT DISTINCT holiday, calendar_year AS year FROM holiday_calendar) p
LEFT JOIN holiday_sales h USING (holiday, year)
