-- uses: county_activity_ewma
-- Latest non-NULL moving averages per county.
SELECT county, arg_max(ewma_orders, year) FILTER (WHERE ewma_orders IS NOT NULL) AS ewma_orders,
       arg_max(ewma_gallons, year) FILTER (WHERE ewma_gallons IS NOT NULL) AS ewma_gallons
FROM county_activity_ewma GROUP BY county
