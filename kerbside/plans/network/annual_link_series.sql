WITH known AS (
    SELECT toid, pollutant, year AS from_year, tonnes AS from_tonnes,
           lead(year, 1, year + 1) OVER series AS to_year,
           lead(tonnes, 1, tonnes) OVER series AS to_tonnes
    FROM {{link_year_tonnes}}
    WINDOW series AS (PARTITION BY toid, pollutant ORDER BY year)
),
filled AS (
    SELECT toid, pollutant, CAST(year AS INTEGER) AS year,
           from_tonnes + (to_tonnes - from_tonnes) * (year - from_year) / (to_year - from_year)
               AS tonnes,
           year > from_year AS interpolated
    FROM (SELECT *, unnest(range(from_year, to_year)) AS year FROM known)
)
SELECT *, sum(tonnes) OVER (PARTITION BY toid, pollutant ORDER BY year) AS cumulative_tonnes
FROM filled
