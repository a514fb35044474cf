-- Right-closed buckets of each amenity feature: (feature, label, order, lower edge, upper edge).
SELECT * FROM (VALUES
  ('bars', '0', 0, -1.0, 0.0), ('bars', '1-5', 1, 0.0, 5.0), ('bars', '6-10', 2, 5.0, 10.0),
  ('bars', '11+', 3, 10.0, 'inf'::DOUBLE),
  ('restaurants', '0', 0, -1.0, 0.0), ('restaurants', '1-10', 1, 0.0, 10.0),
  ('restaurants', '11-20', 2, 10.0, 20.0), ('restaurants', '21+', 3, 20.0, 'inf'::DOUBLE),
  ('stadiums', '0', 0, -1.0, 0.0), ('stadiums', '1+', 1, 0.0, 'inf'::DOUBLE),
  ('supermarkets', '0', 0, -1.0, 0.0), ('supermarkets', '1-2', 1, 0.0, 2.0),
  ('supermarkets', '3+', 2, 2.0, 'inf'::DOUBLE)
) t(feature, bucket, bucket_order, lo, hi)
