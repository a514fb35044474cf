-- uses: monthly_sales, quarterly_sales, holiday_sales
-- Monthly, quarterly and holiday totals as one table.
SELECT 'month' AS kind, year, CAST(month AS VARCHAR) AS period, total_dollars FROM monthly_sales
UNION ALL SELECT 'quarter', year, 'Q' || CAST(quarter AS VARCHAR), total_dollars FROM quarterly_sales
UNION ALL SELECT 'holiday', year, holiday, total_dollars FROM holiday_sales
