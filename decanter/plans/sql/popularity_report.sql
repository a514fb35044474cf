-- uses: top_vendors, top_items, top_stores, top_cities
-- The four top-10 rankings as one table.
SELECT 'vendor' AS ranking, rank, vendor_name AS name, CAST(NULL AS VARCHAR) AS city, total_bottles, total_dollars FROM top_vendors
UNION ALL SELECT 'item', rank, item_name, NULL, total_bottles, total_dollars FROM top_items
UNION ALL SELECT 'store', rank, store_name, city, total_bottles, total_dollars FROM top_stores
UNION ALL SELECT 'city', rank, city, NULL, total_bottles, total_dollars FROM top_cities
