WITH bounds AS {{quantile_bounds}}
SELECT record_id, toid, pollutant, emissions_units, year, vehicle_type, emissions
FROM {{distinct_records}}
WHERE emissions BETWEEN (SELECT lo FROM bounds) AND (SELECT hi FROM bounds)
