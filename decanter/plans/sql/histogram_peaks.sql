-- uses: price_density_histogram
-- Tallest bin of each histogram.
SELECT measure, bin AS peak_bin, (lower + upper) / 2 AS peak_mid, density AS peak_density
FROM (SELECT *, row_number() OVER (PARTITION BY measure ORDER BY n DESC, bin) AS rn
      FROM price_density_histogram)
WHERE rn = 1
