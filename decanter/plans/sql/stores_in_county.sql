-- uses: parse_store_coordinates, focus_region
-- Stores strictly inside the Marlow boundary: inside an outer ring, off its border, clear of holes.
WITH pts AS (SELECT store_name, lon, lat FROM parse_store_coordinates WHERE lon IS NOT NULL AND lat IS NOT NULL),
tested AS (
  SELECT p.store_name, p.lon, p.lat,
         list_transform(f.rings, lambda ring: struct_pack(
           inside := len(list_filter(range(1, len(ring)), lambda j:
               ((ring[j].lat > p.lat) <> (ring[j + 1].lat > p.lat))
               AND p.lon < (ring[j + 1].lon - ring[j].lon) * (p.lat - ring[j].lat) / (ring[j + 1].lat - ring[j].lat) + ring[j].lon)) % 2 = 1,
           border := len(list_filter(range(1, len(ring)), lambda j:
               (ring[j + 1].lon - ring[j].lon) * (p.lat - ring[j].lat) - (ring[j + 1].lat - ring[j].lat) * (p.lon - ring[j].lon) = 0
               AND p.lon BETWEEN least(ring[j].lon, ring[j + 1].lon) AND greatest(ring[j].lon, ring[j + 1].lon)
               AND p.lat BETWEEN least(ring[j].lat, ring[j + 1].lat) AND greatest(ring[j].lat, ring[j + 1].lat))) > 0)) AS t
  FROM pts p, focus_region f
)
SELECT DISTINCT store_name, lon, lat FROM tested
WHERE t[1].inside AND NOT t[1].border
  AND list_bool_and(list_transform(t[2:], lambda h: NOT h.inside AND NOT h.border)) IS NOT FALSE
