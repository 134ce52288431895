WITH RECURSIVE measured AS (
    SELECT toid, tonnes, start_node, end_node, tonnes / length_m AS intensity,
           row_number() OVER (ORDER BY intensity) AS place, count(*) OVER () AS m
    FROM {{link_year_tonnes}} JOIN road_links USING (toid)
    WHERE pollutant = 'nox' AND year = 2019 AND isfinite(length_m) AND length_m > 0
),
hot AS (
    SELECT * FROM measured
    WHERE intensity >= (SELECT intensity FROM measured WHERE place = (9 * m + 9) // 10)
),
ends AS (SELECT toid, unnest([start_node, end_node]) AS node FROM hot),
reached (toid, origin) AS (
    SELECT toid, toid FROM hot
    UNION
    SELECT there.toid, origin
    FROM reached JOIN ends AS here USING (toid) JOIN ends AS there USING (node)
    WHERE origin < there.toid
)
SELECT toid, tonnes, corridor,
       count(*) OVER (PARTITION BY corridor) AS corridor_links,
       sum(tonnes) OVER (PARTITION BY corridor) AS corridor_tonnes
FROM hot JOIN (SELECT toid, min(origin) AS corridor FROM reached GROUP BY toid) USING (toid)
