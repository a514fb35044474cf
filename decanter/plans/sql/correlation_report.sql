-- uses: correlation_by_year
-- Yearly correlation matrices.
SELECT * FROM correlation_by_year
