SELECT *,
       100 * tonnes / nullif(max(tonnes) FILTER (vehicle_group = 'ALL' AND fuel = 'ALL')
                             OVER (PARTITION BY pollutant, year), 0) AS share_pct
FROM (
    SELECT pollutant, year,
           coalesce(classes.vehicle_group, 'ALL') AS vehicle_group,
           coalesce(classes.fuel, 'ALL') AS fuel,
           fsum(cells.tonnes) AS tonnes,
           count(DISTINCT toid) FILTER (cells.tonnes > 0) AS links
    FROM {{cell_tonnes}} AS cells JOIN vehicle_classes AS classes USING (vehicle_type)
    GROUP BY pollutant, year, CUBE (classes.vehicle_group, classes.fuel)
)
