SELECT * EXCLUDE (ratio),
       100 * (ratio - 1) AS change_pct,
       100 * (pow(ratio, 1 / (year - previous_year)) - 1) AS annual_pct
FROM (
    SELECT *,
           lag(year) OVER series AS previous_year,
           tonnes / nullif(lag(tonnes) OVER series, 0) AS ratio
    FROM (
        SELECT pollutant, vehicle_type, year, fsum(tonnes) AS tonnes
        FROM {{cell_tonnes}}
        GROUP BY ALL
    )
    WINDOW series AS (PARTITION BY pollutant, vehicle_type ORDER BY year)
)
