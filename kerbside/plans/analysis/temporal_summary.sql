SELECT year, pollutant,
       round(fsum(emissions), 2) AS sum,
       round(favg(emissions), 2) AS mean,
       round(stddev_samp(emissions), 2) AS std,
       CAST(row_number() OVER (ORDER BY year, pollutant NULLS FIRST) AS INTEGER) AS position
FROM {{clean_facts}}
GROUP BY year, pollutant
