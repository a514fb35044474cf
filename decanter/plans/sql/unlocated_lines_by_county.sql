-- uses: located_lines
-- Lines still without a location after both filling steps, per county and sale year.
SELECT upper(l.county) AS county,
       CAST(year(CASE WHEN regexp_full_match(l.sale_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
                        THEN CAST(try_strptime(l.sale_date, '%m/%d/%Y') AS DATE)
                      WHEN regexp_full_match(l.sale_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                        THEN CAST(try_strptime(l.sale_date, '%Y-%m-%d') AS DATE)
                      WHEN regexp_full_match(l.sale_date, '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}')
                        THEN CAST(try_strptime(l.sale_date, '%Y/%m/%d') AS DATE) END) AS INTEGER) AS year,
       count(*) AS n_lines, count(DISTINCT l.store_name) AS n_stores
FROM located_lines l
WHERE l.store_location IS NULL
GROUP BY 1, 2
