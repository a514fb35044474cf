-- Polygon parts of the Marlow county boundary (outer ring first, then holes).
SELECT rings FROM county_boundaries WHERE county = 'Marlow'
