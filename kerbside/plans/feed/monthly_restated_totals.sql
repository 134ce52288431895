WITH records AS (
    SELECT *, CAST(date_trunc('month', received_at) AS DATE) AS arrival FROM {{keyed_records}}
),
standing AS (
    SELECT *
    FROM records
    JOIN (SELECT DISTINCT arrival AS month_start FROM records) ON arrival <= month_start
    QUALIFY row_number() OVER (PARTITION BY month_start, toid, pollutant, vehicle_type, year
                               ORDER BY reported_at DESC NULLS LAST, record_id DESC) = 1
)
SELECT month_start, pollutant, year, count(*) AS facts, fsum(emissions * factor) AS tonnes
FROM standing JOIN unit_factors USING (emissions_units)
WHERE isfinite(emissions) AND emissions >= 0
GROUP BY ALL
