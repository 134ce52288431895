SELECT pollutant, measure, count(*) AS row_count,
       count(*) FILTER (emissions IS NULL) AS n_null,
       count(*) FILTER (isnan(emissions)) AS n_nan,
       count(*) FILTER (isinf(emissions)) AS n_infinite,
       count(*) FILTER (isfinite(emissions) AND emissions < 0) AS n_negative,
       count(*) FILTER (emissions = 0) AS n_zero,
       count(*) FILTER (isfinite(emissions) AND emissions > 0) AS n_positive,
       min(emissions) FILTER (isfinite(emissions)) AS lowest,
       max(emissions) FILTER (isfinite(emissions)) AS highest
FROM {{inventory_cells}}
GROUP BY pollutant, measure
