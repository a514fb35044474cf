-- uses: county_summary, clean_population
-- County rates after joining the cleaned population.
SELECT s.county, p.population, s.n_stores,
       CASE WHEN s.n_stores <> 0 THEN s.dollars_per_year / s.n_stores / 1000000 END AS sales_per_store_musd,
       CASE WHEN p.population <> 0 THEN s.liters_per_year / p.population END AS liters_per_person,
       s.dollars_per_year / 1000000 AS yearly_sales_musd
FROM county_summary s JOIN clean_population p USING (county)
