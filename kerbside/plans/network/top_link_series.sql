WITH cells AS {{cell_tonnes}},
worst AS (
    SELECT pollutant, vehicle_type, toid, fsum(tonnes) AS total,
           CAST(row_number() OVER (PARTITION BY pollutant, vehicle_type ORDER BY total DESC, toid)
                AS INTEGER) AS position
    FROM cells
    GROUP BY pollutant, vehicle_type, toid
    HAVING total > 0
    QUALIFY position <= 5
)
SELECT pollutant, vehicle_type, toid, year, fsum(tonnes) AS tonnes, total, position
FROM cells JOIN worst USING (pollutant, vehicle_type, toid)
GROUP BY ALL
