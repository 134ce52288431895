SELECT row_number() OVER (ORDER BY pollutant NULLS FIRST, year NULLS FIRST, record_id) AS position,
       record_id, toid, pollutant, emissions_units, year, vehicle_type, emissions
FROM {{distinct_records}}
WHERE NOT isnan(emissions)
