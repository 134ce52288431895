WITH reported AS (
    SELECT toid, count(*) AS row_count, list(DISTINCT pollutant) AS pollutants
    FROM link_inventory
    WHERE toid IS NOT NULL
    GROUP BY toid
),
compared AS (
    SELECT toid, road_links.toid IS NOT NULL AS registered,
           coalesce(row_count, 0) AS inventory_rows,
           [name FOR name IN ['co2', 'nox', 'pm10', 'pm25']
                 IF NOT list_contains(coalesce(pollutants, []), name)] AS missing_pollutants
    FROM reported FULL JOIN road_links USING (toid)
)
SELECT toid,
       CASE WHEN NOT registered THEN 'unregistered'
            WHEN inventory_rows = 0 THEN 'unreported'
            WHEN len(missing_pollutants) > 0 THEN 'incomplete' END AS status,
       inventory_rows, missing_pollutants
FROM compared
WHERE status IS NOT NULL
