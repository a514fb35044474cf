-- uses: describe_quartiles, price_percentiles, histogram_peaks, normality_test
-- One row per measure: summary, quartiles, p99, histogram peak and normality test.
SELECT d.measure, d.n, d.mean, d.stddev, d.p25, d.p50, d.p75, p.value AS p99,
       h.peak_mid, h.peak_density, t.k2, t.p_value
FROM describe_quartiles d
JOIN price_percentiles p ON p.measure = d.measure AND p.prob = 0.99
LEFT JOIN histogram_peaks h ON h.measure = d.measure
LEFT JOIN normality_test t ON t.measure = d.measure
