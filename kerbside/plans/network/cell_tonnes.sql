SELECT toid, pollutant, vehicle_type, year, emissions * factor AS tonnes
FROM {{present_facts}} JOIN unit_factors USING (emissions_units)
WHERE isfinite(emissions) AND emissions >= 0 AND toid IS NOT NULL AND pollutant IS NOT NULL
