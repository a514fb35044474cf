-- uses: clean_sales
-- Monthly bottles of the leading items in 2013, 2017 and 2021, cinnamon whisky family merged.
WITH labelled AS (
  SELECT sale_date, bottles_sold,
         CASE WHEN item_name LIKE '%EMBERLY%' THEN 'EMBERLY CINNAMON WHISKY' ELSE item_name END AS item_name
  FROM clean_sales WHERE year(sale_date) IN (2013, 2017, 2021)
)
SELECT CAST(year(sale_date) AS INTEGER) AS year, CAST(month(sale_date) AS INTEGER) AS month, item_name,
       CAST(sum(bottles_sold) AS BIGINT) AS total_bottles
FROM labelled
WHERE item_name IN ('EMBERLY CINNAMON WHISKY', 'NORTHGATE CANADIAN', 'PRAIRIE HAWK VODKA',
                    'BARLOW VODKA', 'ROYAL CREST', 'EMBERLY CINNAMON')
GROUP BY 1, 2, 3
