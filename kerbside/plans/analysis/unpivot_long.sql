SELECT toid, pollutant, emissions_units, year, vehicle_type, emissions
FROM {{inventory_cells}}
