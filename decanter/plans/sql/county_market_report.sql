-- uses: county_metrics
-- County metrics of the market study.
SELECT * FROM county_metrics
