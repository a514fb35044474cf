-- uses: county_activity
-- County activity joined to vandalism counts; first 60 by (county, incidents) train.
WITH o AS (SELECT DISTINCT upper(county) AS county, incidents FROM vandalism_counts)
SELECT a.county, a.order_count, a.total_gallons, o.incidents,
       CASE WHEN row_number() OVER (ORDER BY a.county, o.incidents) <= 60 THEN 'train' ELSE 'test' END AS split
FROM county_activity a JOIN o USING (county)
