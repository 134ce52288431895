SELECT district, pollutant, year, count(*) AS links, fsum(sums.tonnes) AS tonnes,
       fsum(length_m / 1000) FILTER (isfinite(length_m) AND length_m > 0) AS length_km,
       fsum(sums.tonnes) FILTER (isfinite(length_m) AND length_m > 0) / length_km AS tonnes_per_km
FROM {{link_year_tonnes}} AS sums LEFT JOIN road_links USING (toid)
GROUP BY district, pollutant, year
