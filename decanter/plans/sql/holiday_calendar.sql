-- uses: clean_sales
-- Seven days around five holidays for each sale year 2018 to 2024.
WITH years AS (
  SELECT DISTINCT CAST(year(sale_date) AS INTEGER) AS y FROM clean_sales
  WHERE year(sale_date) BETWEEN 2018 AND 2024
),
h AS (
  SELECT y, 'New Year' AS holiday, make_date(y, 1, 1) AS d FROM years
  UNION ALL SELECT y, 'Valentine''s Day', make_date(y, 2, 14) FROM years
  UNION ALL SELECT y, 'Halloween', make_date(y, 10, 31) FROM years
  UNION ALL SELECT y, 'Thanksgiving',
                   make_date(y, 11, 1) + CAST((4 - isodow(make_date(y, 11, 1)) + 7) % 7 + 21 AS INTEGER)
            FROM years
  UNION ALL SELECT y, 'Christmas', make_date(y, 12, 25) FROM years
)
SELECT y AS calendar_year, holiday, CAST(o AS INTEGER) AS offset, CAST(d + CAST(o AS INTEGER) AS DATE) AS day
FROM h, (SELECT unnest(range(-3, 4)) AS o)
