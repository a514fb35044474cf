-- uses: store_amenity_table
-- One row per store, amenity feature and rate.
WITH f AS (
  UNPIVOT (SELECT store_name, CAST(bars AS DOUBLE) AS bars, CAST(restaurants AS DOUBLE) AS restaurants,
                  CAST(stadiums AS DOUBLE) AS stadiums, CAST(supermarkets AS DOUBLE) AS supermarkets
           FROM store_amenity_table)
  ON bars, restaurants, stadiums, supermarkets INTO NAME feature VALUE x
),
r AS (
  UNPIVOT (SELECT store_name, transactions_per_year, dollars_per_year, liters_per_year,
                  dollars_per_transaction, liters_per_transaction FROM store_amenity_table)
  ON transactions_per_year, dollars_per_year, liters_per_year, dollars_per_transaction,
     liters_per_transaction INTO NAME metric VALUE y
)
SELECT f.feature, r.metric, f.store_name, f.x, r.y FROM f JOIN r USING (store_name)
