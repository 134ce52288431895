SELECT * FROM {{distinct_records}}
WHERE toid IS NOT NULL AND pollutant IS NOT NULL AND vehicle_type IS NOT NULL AND year IS NOT NULL
