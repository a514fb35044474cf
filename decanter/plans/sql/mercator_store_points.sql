-- uses: parse_store_coordinates
-- Store points in Web Mercator metres.
SELECT store_name, 6378137 * radians(lon) AS x, 6378137 * ln(tan(pi() / 4 + radians(lat) / 2)) AS y
FROM parse_store_coordinates
