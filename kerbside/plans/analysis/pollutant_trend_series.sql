SELECT pollutant,
       CAST(row_number() OVER (ORDER BY min(year), pollutant NULLS FIRST) AS INTEGER)
           AS legend_position,
       list(year ORDER BY year) AS years,
       list(sum ORDER BY year) AS sums
FROM {{temporal_summary}}
GROUP BY pollutant
