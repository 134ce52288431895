SELECT year,
       max(mean) FILTER (pollutant = 'co2') AS co2,
       max(mean) FILTER (pollutant = 'nox') AS nox,
       max(mean) FILTER (pollutant = 'pm10') AS pm10,
       max(mean) FILTER (pollutant = 'pm25') AS pm25
FROM {{temporal_summary}}
GROUP BY year
