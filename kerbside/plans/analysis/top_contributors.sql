SELECT *,
       CAST(row_number() OVER (ORDER BY emissions DESC, vehicle_type, pollutant NULLS FIRST)
            AS INTEGER) AS position
FROM (
    SELECT vehicle_type, pollutant, round(fsum(emissions), 2) AS emissions
    FROM {{clean_facts}}
    GROUP BY ALL
)
