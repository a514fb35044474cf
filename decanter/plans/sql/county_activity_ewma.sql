-- uses: county_activity_by_year
-- Span-3 adjusted exponentially weighted means along each county's yearly rows.
WITH r AS (SELECT *, row_number() OVER (PARTITION BY county ORDER BY year) AS t FROM county_activity_by_year)
SELECT a.county, a.year,
       sum(power(0.5, a.t - b.t) * b.order_count) / sum(power(0.5, a.t - b.t)) AS ewma_orders,
       sum(power(0.5, a.t - b.t) * b.total_gallons) / sum(power(0.5, a.t - b.t)) AS ewma_gallons
FROM r a JOIN r b ON a.county = b.county AND b.t <= a.t
GROUP BY a.county, a.year
