-- uses: clean_sales
-- Lines per pack size, NULL included.
SELECT pack, CAST(count(*) AS BIGINT) AS n FROM clean_sales GROUP BY pack
