-- uses: store_summary
-- Rates per year of tenure and per transaction, stores open at least half a year.
WITH t AS (
  SELECT *, CAST(round(datediff('day', first_date, last_date) / 365.0) AS INTEGER) AS tenure_years
  FROM store_summary
)
SELECT store_name, tenure_years,
       n_transactions / tenure_years AS transactions_per_year,
       total_dollars / tenure_years AS dollars_per_year,
       total_liters / tenure_years AS liters_per_year,
       CASE WHEN n_transactions <> 0 THEN total_dollars / n_transactions END AS dollars_per_transaction,
       CASE WHEN n_transactions <> 0 THEN total_liters / n_transactions END AS liters_per_transaction
FROM t WHERE tenure_years > 0
