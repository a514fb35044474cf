-- Per store name: smallest present location, gazetteer answer for stores without one, and the fill value.
WITH stores AS (
  SELECT store_name,
         count(*) AS n_rows,
         count(*) FILTER (WHERE store_location IS NULL OR trim(store_location) = '') AS n_missing,
         min(store_id) AS store_id,
         min(CASE WHEN trim(store_location) <> '' THEN store_location END) AS sibling_location
  FROM invoice_lines
  GROUP BY store_name
),
pairs AS (
  SELECT store_name, address, city,
         row_number() OVER (PARTITION BY store_name ORDER BY address, city) AS rn
  FROM invoice_lines
  WHERE address IS NOT NULL AND city IS NOT NULL
),
gaz AS (
  SELECT address_key, lon, lat,
         row_number() OVER (PARTITION BY address_key ORDER BY lon, lat) AS rn
  FROM gazetteer
  WHERE lon IS NOT NULL AND lat IS NOT NULL
),
keyed AS (
  SELECT s.*, p.address, p.city,
         CASE WHEN s.store_name IS NOT NULL AND s.sibling_location IS NULL
              THEN p.address || ', ' || p.city || ', Plainsland' END AS address_key
  FROM stores s
  LEFT JOIN pairs p ON p.store_name = s.store_name AND p.rn = 1
)
SELECT k.store_name, k.n_rows, k.n_missing, k.store_id, k.sibling_location, k.address, k.city,
       k.address_key, g.lon, g.lat,
       CASE WHEN g.lon IS NOT NULL
            THEN 'POINT (' || CAST(g.lon AS VARCHAR) || ' ' || CAST(g.lat AS VARCHAR) || ')' END
         AS gazetteer_location,
       coalesce(k.sibling_location,
                CASE WHEN g.lon IS NOT NULL
                     THEN 'POINT (' || CAST(g.lon AS VARCHAR) || ' ' || CAST(g.lat AS VARCHAR) || ')' END)
         AS fill_location
FROM keyed k
LEFT JOIN gaz g ON g.address_key = k.address_key AND g.rn = 1
