SELECT *, sum(tonnes) OVER link_year AS link_tonnes, 100 * tonnes / link_tonnes AS share_pct
FROM (
    SELECT toid, pollutant, year, vehicle_type, fsum(tonnes) AS tonnes
    FROM {{cell_tonnes}}
    GROUP BY ALL
)
WINDOW link_year AS (PARTITION BY toid, pollutant, year)
QUALIFY link_tonnes > 0 AND row_number() OVER (link_year ORDER BY tonnes DESC, vehicle_type) = 1
