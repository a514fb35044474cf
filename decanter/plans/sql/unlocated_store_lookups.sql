-- uses: store_fills
-- Stores without any present location, their gazetteer query text and answer.
SELECT store_name, address_key, lon, lat, gazetteer_location AS store_location
FROM store_fills
WHERE store_name IS NOT NULL AND sibling_location IS NULL
