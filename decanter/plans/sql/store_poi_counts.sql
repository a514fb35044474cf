-- uses: stores_in_county, select_county_pois, clean_sales
-- Selected POIs within 2 km (Mercator) of selling Marlow stores, by tag combination.
WITH s AS (
  SELECT store_name, 6378137 * radians(lon) AS sx, 6378137 * ln(tan(pi() / 4 + radians(lat) / 2)) AS sy
  FROM stores_in_county
  WHERE store_name IN (SELECT store_name FROM clean_sales WHERE upper(county) = 'MARLOW')
),
p AS (
  SELECT poi_id, amenity, leisure, shop,
         list_transform(vertices, lambda v: struct_pack(x := 6378137 * radians(v.lon),
                                                          y := 6378137 * ln(tan(pi() / 4 + radians(v.lat) / 2)))) AS xy
  FROM select_county_pois
),
pairs AS (
  SELECT s.store_name, p.poi_id, coalesce(p.amenity, 'None') AS amenity,
         coalesce(p.leisure, 'None') AS leisure, coalesce(p.shop, 'None') AS shop
  FROM s, p
  WHERE list_bool_and(list_transform(p.xy, lambda q: sqrt(power(q.x - s.sx, 2) + power(q.y - s.sy, 2)) < 2000))
)
SELECT store_name, amenity, leisure, shop, CAST(count(DISTINCT poi_id) AS BIGINT) AS count
FROM pairs GROUP BY ALL
