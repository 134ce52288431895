SELECT pollutant, count(*) AS facts, q1, median, q3,
       least(min(emissions) FILTER (emissions >= q1 - 1.5 * (q3 - q1)), q1) AS whisker_lo,
       greatest(max(emissions) FILTER (emissions <= q3 + 1.5 * (q3 - q1)), q3) AS whisker_hi,
       count(*) FILTER (emissions NOT BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1))
           AS n_outliers
FROM (
    SELECT pollutant, emissions,
           quantile_cont(emissions, 0.25) OVER box AS q1,
           quantile_cont(emissions, 0.5) OVER box AS median,
           quantile_cont(emissions, 0.75) OVER box AS q3
    FROM {{clean_facts}}
    WINDOW box AS (PARTITION BY pollutant)
)
GROUP BY pollutant, q1, median, q3
