-- uses: store_poi_counts
-- Restaurants, bars, stadium rows and supermarkets per store.
SELECT store_name,
       CAST(sum(CASE WHEN amenity IN ('restaurant', 'cafe') THEN count ELSE 0 END) AS BIGINT) AS restaurants,
       CAST(sum(CASE WHEN amenity IN ('bar', 'pub') THEN count ELSE 0 END) AS BIGINT) AS bars,
       CAST(count(*) FILTER (WHERE leisure <> 'None') AS BIGINT) AS stadiums,
       CAST(sum(CASE WHEN shop <> 'None' THEN count ELSE 0 END) AS BIGINT) AS supermarkets
FROM store_poi_counts GROUP BY store_name
