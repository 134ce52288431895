WITH latest AS (
    SELECT toid, pollutant, emissions_units, 'road_' || vehicle_type AS measure, year, emissions
    FROM {{keyed_records}}
    WHERE emissions_units IS NOT NULL
      AND year IN (2019, 2025, 2030)
      AND vehicle_type IN (
          'car_diesel', 'car_electric', 'car_petrol', 'lgv_diesel', 'lgv_electric', 'hgv_rigid',
          'hgv_articulated', 'tfl_bus', 'non_tfl_bus_or_coach', 'taxi', 'motorcycle')
    QUALIFY row_number() OVER (PARTITION BY toid, pollutant, emissions_units, vehicle_type, year
                               ORDER BY reported_at DESC NULLS LAST, record_id DESC) = 1
)
PIVOT latest
ON measure IN (
       'road_car_diesel', 'road_car_electric', 'road_car_petrol', 'road_lgv_diesel',
       'road_lgv_electric', 'road_hgv_rigid', 'road_hgv_articulated', 'road_tfl_bus',
       'road_non_tfl_bus_or_coach', 'road_taxi', 'road_motorcycle'),
   year IN (2019, 2025, 2030)
USING first(emissions)
GROUP BY toid, pollutant, emissions_units
