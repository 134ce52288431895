WITH ends AS (
    SELECT toid, pollutant, vehicle_type,
           fsum(tonnes) FILTER (year = 2019) AS before,
           fsum(tonnes) FILTER (year = 2030) AS after
    FROM {{cell_tonnes}}
    GROUP BY ALL
)
SELECT district, pollutant, vehicle_type,
       fsum(before) AS tonnes_2019,
       fsum(after) AS tonnes_2030,
       100 * (tonnes_2030 - tonnes_2019)
           / nullif(sum(tonnes_2019) OVER (PARTITION BY district, pollutant), 0) AS change_points
FROM ends LEFT JOIN road_links USING (toid)
WHERE before IS NOT NULL AND after IS NOT NULL
GROUP BY district, pollutant, vehicle_type
