WITH baseline AS (
    SELECT toid, pollutant, emissions_units, year, vehicle_type,
           min(emissions) AS lowest, max(emissions) AS highest
    FROM {{present_facts}}
    WHERE isfinite(emissions) AND emissions > 0
    GROUP BY ALL
)
SELECT record_id, toid, pollutant, emissions_units, year, vehicle_type, emissions, lowest, highest,
       CASE WHEN emissions > highest THEN 'high' ELSE 'low' END AS side
FROM {{distinct_records}} JOIN baseline USING (toid, pollutant, emissions_units, year, vehicle_type)
WHERE isfinite(emissions) AND emissions NOT BETWEEN lowest / 2 AND 2 * highest
