-- uses: county_metrics
-- Every boundary county with its metrics.
SELECT b.county, m.n_stores, m.sales_per_store_musd, m.liters_per_person, m.yearly_sales_musd
FROM (SELECT DISTINCT county FROM county_boundaries) b
LEFT JOIN county_metrics m ON m.county = upper(b.county)
