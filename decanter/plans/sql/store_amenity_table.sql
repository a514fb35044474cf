-- uses: store_performance, amenity_features
-- Store rates beside amenity features, 0 where a store has none.
SELECT p.store_name, p.transactions_per_year, p.dollars_per_year, p.liters_per_year,
       p.dollars_per_transaction, p.liters_per_transaction,
       coalesce(a.restaurants, 0) AS restaurants, coalesce(a.bars, 0) AS bars,
       coalesce(a.stadiums, 0) AS stadiums, coalesce(a.supermarkets, 0) AS supermarkets
FROM store_performance p LEFT JOIN amenity_features a USING (store_name)
