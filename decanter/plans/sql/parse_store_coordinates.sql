-- uses: store_directory
-- Longitude and latitude parsed from each store's WKT point.
SELECT store_name, store_location,
       CASE WHEN regexp_full_match(store_location, 'POINT *\( *([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)) +([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)) *\) *')
            THEN TRY_CAST(regexp_extract(store_location, 'POINT *\( *([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)) +([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)) *\) *', 1) AS DOUBLE) END AS lon,
       CASE WHEN regexp_full_match(store_location, 'POINT *\( *([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)) +([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)) *\) *')
            THEN TRY_CAST(regexp_extract(store_location, 'POINT *\( *([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)) +([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)) *\) *', 2) AS DOUBLE) END AS lat
FROM store_directory
