-- uses: focus_region
-- Tagged POIs with at least one vertex strictly inside the Marlow region.
WITH tagged AS (
  SELECT DISTINCT ON (poi_id) poi_id, amenity, leisure, shop, vertices FROM pois
  WHERE (amenity IN ('bar', 'pub', 'restaurant', 'cafe') OR leisure = 'stadium' OR shop = 'supermarket')
    AND len(vertices) > 0
),
verts AS (SELECT poi_id, unnest(vertices) AS v FROM tagged),
tested AS (
  SELECT vv.poi_id,
         list_transform(f.rings, lambda ring: struct_pack(
           inside := len(list_filter(range(1, len(ring)), lambda j:
               ((ring[j].lat > vv.v.lat) <> (ring[j + 1].lat > vv.v.lat))
               AND vv.v.lon < (ring[j + 1].lon - ring[j].lon) * (vv.v.lat - ring[j].lat) / (ring[j + 1].lat - ring[j].lat) + ring[j].lon)) % 2 = 1,
           border := len(list_filter(range(1, len(ring)), lambda j:
               (ring[j + 1].lon - ring[j].lon) * (vv.v.lat - ring[j].lat) - (ring[j + 1].lat - ring[j].lat) * (vv.v.lon - ring[j].lon) = 0
               AND vv.v.lon BETWEEN least(ring[j].lon, ring[j + 1].lon) AND greatest(ring[j].lon, ring[j + 1].lon)
               AND vv.v.lat BETWEEN least(ring[j].lat, ring[j + 1].lat) AND greatest(ring[j].lat, ring[j + 1].lat))) > 0)) AS t
  FROM verts vv, focus_region f
),
inside AS (
  SELECT DISTINCT poi_id FROM tested
  WHERE t[1].inside AND NOT t[1].border
    AND list_bool_and(list_transform(t[2:], lambda h: NOT h.inside AND NOT h.border)) IS NOT FALSE
)
SELECT t.* FROM tagged t WHERE poi_id IN (SELECT poi_id FROM inside)
