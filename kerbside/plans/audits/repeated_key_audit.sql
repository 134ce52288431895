SELECT toid, pollutant, CAST(sum(copies) AS BIGINT) AS row_count, count(*) AS versions,
       CASE WHEN versions = 1 THEN 'copy' ELSE 'conflict' END AS kind
FROM (
    SELECT toid, pollutant, emissions_units, COLUMNS('^road_'), count(*) AS copies
    FROM link_inventory
    WHERE toid IS NOT NULL AND pollutant IS NOT NULL
    GROUP BY ALL
)
GROUP BY toid, pollutant
HAVING row_count > 1
