-- uses: located_lines
-- One row per store name over located lines.
WITH pairs AS (
  SELECT store_name, address, city,
         row_number() OVER (PARTITION BY store_name ORDER BY address, city) AS rn
  FROM located_lines WHERE address IS NOT NULL AND city IS NOT NULL
),
agg AS (
  SELECT store_name, min(store_id) AS store_id,
         min(CASE WHEN trim(store_location) <> '' THEN store_location END) AS store_location,
         count(*) AS n_lines
  FROM located_lines WHERE store_name IS NOT NULL GROUP BY store_name
)
SELECT a.store_name, a.store_id, p.address, p.city, a.store_location,
       CAST(a.n_lines AS BIGINT) AS n_lines
FROM agg a LEFT JOIN pairs p ON p.store_name = a.store_name AND p.rn = 1
