-- uses: moments
-- Normal density with mean and sample stddev at 100 points on [0, p99].
WITH s AS (SELECT * FROM moments WHERE measure IN ('bottle_cost', 'bottle_retail') AND n >= 2 AND stddev > 0),
pts AS (SELECT measure, mean, stddev, cap, CAST(unnest(range(0, 100)) AS INTEGER) AS point FROM s)
SELECT measure, point, cap * point / 99.0 AS x,
       exp(-power(cap * point / 99.0 - mean, 2) / (2 * stddev * stddev)) / (stddev * sqrt(2 * pi())) AS density
FROM pts
