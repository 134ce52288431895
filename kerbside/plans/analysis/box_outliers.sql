SELECT * EXCLUDE (q1, q3), CASE WHEN emissions < q1 THEN 'low' ELSE 'high' END AS side
FROM (
    SELECT *,
           quantile_cont(emissions, 0.25) OVER box AS q1,
           quantile_cont(emissions, 0.75) OVER box AS q3
    FROM {{clean_facts}}
    WINDOW box AS (PARTITION BY pollutant)
)
WHERE emissions NOT BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)
