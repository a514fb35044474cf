-- uses: moments
-- D'Agostino-Pearson omnibus test from population skewness and kurtosis.
WITH s AS (
  SELECT measure, CAST(n AS DOUBLE) AS n, m2, m3 / power(m2, 1.5) AS g, m4 / (m2 * m2) AS b2,
         n >= 8 AND m2 > 0 AS ok
  FROM moments WHERE measure IN ('bottle_cost', 'bottle_retail')
),
a AS (
  SELECT *, g * sqrt((n + 1) * (n + 3) / (6 * (n - 2))) AS y,
         3 * (n * n + 27 * n - 70) * (n + 1) * (n + 3) / ((n - 2) * (n + 5) * (n + 7) * (n + 9)) AS beta2,
         (b2 - 3 * (n - 1) / (n + 1)) / sqrt(24 * n * (n - 2) * (n - 3) / ((n + 1) * (n + 1) * (n + 3) * (n + 5))) AS u,
         6 * (n * n - 5 * n + 2) / ((n + 7) * (n + 9)) * sqrt(6 * (n + 3) * (n + 5) / (n * (n - 2) * (n - 3))) AS sb1
  FROM s
),
b AS (
  SELECT *, sqrt(2 * (beta2 - 1)) - 1 AS w2,
         6 + (8 / sb1) * (2 / sb1 + sqrt(1 + 4 / (sb1 * sb1))) AS aa
  FROM a
),
z AS (
  SELECT measure, n, ok,
         asinh(y / sqrt(2 / (w2 - 1))) / sqrt(ln(w2) / 2) AS z1,
         (1 - 2 / (9 * aa) - cbrt((1 - 2 / aa) / (1 + u * sqrt(2 / (aa - 4))))) / sqrt(2 / (9 * aa)) AS z2
  FROM b
)
SELECT measure, CAST(n AS BIGINT) AS n,
       CASE WHEN ok THEN z1 END AS skew_z, CASE WHEN ok THEN z2 END AS kurt_z,
       CASE WHEN ok THEN z1 * z1 + z2 * z2 END AS k2,
       CASE WHEN ok THEN exp(-(z1 * z1 + z2 * z2) / 2) END AS p_value
FROM z
