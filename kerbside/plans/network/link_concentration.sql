WITH running AS (
    SELECT pollutant, year,
           row_number() OVER descending AS links,
           sum(tonnes) OVER descending AS top_tonnes,
           count(*) OVER curve AS all_links,
           sum(tonnes) OVER curve AS all_tonnes
    FROM {{link_year_tonnes}}
    WHERE tonnes > 0
    WINDOW curve AS (PARTITION BY pollutant, year),
           descending AS (PARTITION BY pollutant, year ORDER BY tonnes DESC, toid)
),
points AS (
    SELECT pollutant, year, top_pct, (top_pct * all_links + 99) // 100 AS links
    FROM (SELECT *, unnest(range(1, 101)) AS top_pct FROM running WHERE links = 1)
)
SELECT pollutant, year, CAST(top_pct AS INTEGER) AS top_pct, links, top_tonnes AS tonnes,
       100 * top_tonnes / all_tonnes AS share_pct
FROM points JOIN running USING (pollutant, year, links)
