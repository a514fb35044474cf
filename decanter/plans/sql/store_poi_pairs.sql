-- uses: parse_store_coordinates
-- Brute force: every store and POI with all vertices within 2000 Web Mercator metres.
WITH s AS (
  SELECT store_name, 6378137 * radians(lon) AS sx, 6378137 * ln(tan(pi() / 4 + radians(lat) / 2)) AS sy
  FROM parse_store_coordinates WHERE lon IS NOT NULL AND lat IS NOT NULL
),
p AS (
  SELECT DISTINCT ON (poi_id) poi_id, amenity, leisure, shop,
         list_transform(vertices, lambda v: struct_pack(x := 6378137 * radians(v.lon),
                                                          y := 6378137 * ln(tan(pi() / 4 + radians(v.lat) / 2)))) AS xy
  FROM pois WHERE len(vertices) > 0
)
SELECT s.store_name, p.poi_id, p.amenity, p.leisure, p.shop,
       sqrt(power(p.xy[1].x - s.sx, 2) + power(p.xy[1].y - s.sy, 2)) AS distance_m
FROM s, p
WHERE list_bool_and(list_transform(p.xy, lambda q: sqrt(power(q.x - s.sx, 2) + power(q.y - s.sy, 2)) < 2000))
