-- uses: clean_sales
-- After merging the newer extract, the table equals cleaning the whole extract.
SELECT * FROM clean_sales
