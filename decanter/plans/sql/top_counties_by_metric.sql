-- uses: county_metrics
-- Five leading counties per metric.
WITH long AS (
  UNPIVOT (SELECT county, CAST(n_stores AS DOUBLE) AS n_stores, sales_per_store_musd,
                  liters_per_person, yearly_sales_musd FROM county_metrics)
  ON n_stores, sales_per_store_musd, liters_per_person, yearly_sales_musd
  INTO NAME metric VALUE value
)
SELECT metric, rank, county, value FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY metric ORDER BY value DESC, county) AS INTEGER) AS rank
  FROM long WHERE value IS NOT NULL)
WHERE rank <= 5
