SELECT toid, pollutant, emissions_units,
       COLUMNS(lambda name: starts_with(name, 'road_')
                            AND NOT regexp_matches(name, '^road_(lgv_petrol|phv|total)_'))
FROM link_inventory
