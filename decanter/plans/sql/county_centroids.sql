-- Area centroid of each county over its parts; holes count negatively.
WITH r AS (
  SELECT county, i, rings[i] AS ring
  FROM county_boundaries, range(1, 1000) t(i)
  WHERE i <= len(rings)
),
s AS (
  SELECT county, i,
         list_sum(list_transform(range(1, len(ring)), lambda j: ring[j].lon * ring[j + 1].lat - ring[j + 1].lon * ring[j].lat)) AS a2,
         list_sum(list_transform(range(1, len(ring)), lambda j: (ring[j].lon + ring[j + 1].lon) * (ring[j].lon * ring[j + 1].lat - ring[j + 1].lon * ring[j].lat))) AS cx6,
         list_sum(list_transform(range(1, len(ring)), lambda j: (ring[j].lat + ring[j + 1].lat) * (ring[j].lon * ring[j + 1].lat - ring[j + 1].lon * ring[j].lat))) AS cy6
  FROM r
),
w AS (
  SELECT county, CASE WHEN i = 1 THEN 1 ELSE -1 END * abs(a2) / 2 AS wt,
         cx6 / (3 * a2) AS cx, cy6 / (3 * a2) AS cy
  FROM s WHERE a2 <> 0
)
SELECT county, sum(wt * cx) / sum(wt) AS lon, sum(wt * cy) / sum(wt) AS lat FROM w GROUP BY county
