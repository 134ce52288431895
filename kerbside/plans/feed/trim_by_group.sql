SELECT record_id, toid, pollutant, emissions_units, year, vehicle_type, emissions,
       max(emissions) FILTER (place = (size + 99) // 100) OVER comparable AS lo,
       max(emissions) FILTER (place = (99 * size + 99) // 100) OVER comparable AS hi
FROM (
    SELECT *, row_number() OVER (alike ORDER BY emissions) AS place, count(*) OVER alike AS size
    FROM {{distinct_records}}
    WHERE NOT isnan(emissions)
    WINDOW alike AS (PARTITION BY pollutant, emissions_units, vehicle_type)
)
WINDOW comparable AS (PARTITION BY pollutant, emissions_units, vehicle_type)
QUALIFY emissions BETWEEN lo AND hi
