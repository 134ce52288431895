WITH facts AS {{clean_facts}},
years AS (
    SELECT year, count(*) AS m, stddev_samp(emissions) * pow(count(*), -0.2) AS h,
           min(emissions) AS lowest, max(emissions) AS highest
    FROM facts
    GROUP BY year
    HAVING lowest < highest
),
grid AS (
    SELECT *, lowest - 2 * h + grid_index * (highest - lowest + 4 * h) / 99 AS x
    FROM (SELECT *, CAST(unnest(range(100)) AS INTEGER) AS grid_index FROM years)
)
SELECT year, grid_index, x,
       fsum(exp(-pow((x - emissions) / h, 2) / 2)) / (m * h * sqrt(2 * pi())) AS density
FROM grid JOIN facts USING (year)
GROUP BY year, grid_index, x, m, h
