SELECT year, pollutant, count(*) AS count, fsum(emissions) AS sum, favg(emissions) AS mean,
       stddev_samp(emissions) AS std
FROM {{distinct_records}}
WHERE isfinite(emissions)
GROUP BY year, pollutant
