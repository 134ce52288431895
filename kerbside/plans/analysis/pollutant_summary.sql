SELECT pollutant, year, sum, mean, std,
       CAST(row_number() OVER (ORDER BY pollutant NULLS FIRST, year) AS INTEGER) AS position
FROM {{temporal_summary}}
