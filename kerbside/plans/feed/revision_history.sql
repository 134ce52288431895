SELECT record_id, toid, pollutant, emissions_units, year, vehicle_type, emissions,
       row_number() OVER versions AS version,
       lag(emissions) OVER versions AS previous_emissions,
       reported_at AS valid_from,
       lead(reported_at) OVER versions AS valid_to,
       lead(record_id) OVER versions IS NULL AS is_current
FROM {{keyed_records}}
WINDOW versions AS (
    PARTITION BY toid, pollutant, vehicle_type, year ORDER BY reported_at NULLS FIRST, record_id)
