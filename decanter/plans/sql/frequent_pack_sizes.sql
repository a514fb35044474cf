-- uses: pack_frequency
-- Pack sizes with at least 0.1% of lines.
SELECT pack, n, n / total AS share
FROM (SELECT *, sum(n) OVER () AS total FROM pack_frequency)
WHERE n >= 0.001 * total
