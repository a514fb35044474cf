-- uses: located_lines, sibling_location_backfill
-- Rows, stores, located stores and missing rows before and after each filling step.
WITH stages AS (
  SELECT 0 AS i, 'raw' AS stage, store_name, store_location FROM invoice_lines
  UNION ALL
  SELECT 1, 'siblings', store_name, store_location FROM sibling_location_backfill
  UNION ALL
  SELECT 2, 'gazetteer', store_name, store_location FROM located_lines
),
per_stage AS (
  SELECT i, stage,
         count(*) AS rows,
         count(DISTINCT store_name) AS stores,
         count(DISTINCT CASE WHEN trim(store_location) <> '' THEN store_name END) AS located_stores,
         count(*) FILTER (WHERE store_location IS NULL OR trim(store_location) = '') AS missing_rows
  FROM stages GROUP BY i, stage
)
SELECT stage, CAST(rows AS BIGINT) AS rows, CAST(stores AS BIGINT) AS stores,
       CAST(located_stores AS BIGINT) AS located_stores,
       CAST(stores - located_stores AS BIGINT) AS unlocated_stores,
       CAST(missing_rows AS BIGINT) AS missing_rows,
       CAST(coalesce(lag(missing_rows) OVER (ORDER BY i) - missing_rows, 0) AS BIGINT) AS filled_rows
FROM per_stage
