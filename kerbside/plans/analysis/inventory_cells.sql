-- Every measure cell of the inventory. source_row tells apart rows that are otherwise equal.
SELECT source_row, toid, pollutant, emissions_units, measure,
       CAST(regexp_extract(measure, '_([^_]*)$', 1) AS INTEGER) AS year,
       regexp_extract(measure, '^road_(.*)_[^_]*$', 1) AS vehicle_type,
       emissions
FROM (SELECT row_number() OVER () AS source_row, * FROM link_inventory)
UNPIVOT INCLUDE NULLS (emissions FOR measure IN (COLUMNS('^road_')))
