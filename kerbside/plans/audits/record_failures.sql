SELECT record_id,
       [reason FOR reason IN [
           CASE WHEN toid IN (SELECT toid FROM road_links) THEN NULL ELSE 'toid' END,
           CASE WHEN pollutant IN ('nox', 'pm10', 'pm25', 'co2') THEN NULL ELSE 'pollutant' END,
           CASE WHEN emissions_units IN (SELECT emissions_units FROM unit_factors)
                THEN NULL ELSE 'units' END,
           CASE WHEN year IN (2019, 2025, 2030) THEN NULL ELSE 'year' END,
           CASE WHEN vehicle_type IN (SELECT vehicle_type FROM vehicle_classes)
                THEN NULL ELSE 'vehicle_type' END,
           CASE WHEN NOT isfinite(emissions) OR emissions < 0 THEN 'emissions' END
       ] IF reason IS NOT NULL] AS reasons
FROM {{distinct_records}}
WHERE len(reasons) > 0
