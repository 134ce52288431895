SELECT toid, pollutant, year, fsum(tonnes) AS tonnes FROM {{cell_tonnes}} GROUP BY ALL
