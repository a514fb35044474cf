-- uses: frequent_pack_sizes
-- The commonest frequent pack size.
SELECT pack, n FROM frequent_pack_sizes ORDER BY n DESC, pack NULLS LAST LIMIT 1
