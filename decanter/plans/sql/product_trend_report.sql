-- uses: item_monthly_trend, pack_monthly_trend
-- Item and pack trends as one table.
SELECT 'item' AS series, year, month, item_name AS label, total_bottles FROM item_monthly_trend
UNION ALL
SELECT 'pack', year, month, CAST(pack AS VARCHAR), total_bottles FROM pack_monthly_trend
