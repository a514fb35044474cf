-- Census rows '.NAME County, Plainsland' to upper-case county and integer population.
SELECT upper(regexp_extract(trim(area), '^\. *(.+) County, Plainsland$', 1)) AS county,
       TRY_CAST(replace(estimate, ',', '') AS INTEGER) AS population
FROM county_population
WHERE regexp_full_match(trim(area), '\. *(.+) County, Plainsland')
