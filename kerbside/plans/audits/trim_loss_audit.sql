WITH bounds AS {{inventory_bounds}}
SELECT pollutant, vehicle_type, count(*) AS facts,
       count(*) FILTER (emissions < lo) AS below,
       count(*) FILTER (emissions > hi) AS above,
       coalesce(fsum(emissions) FILTER (isfinite(emissions) AND emissions BETWEEN lo AND hi), 0)
           AS kept_sum,
       coalesce(fsum(emissions) FILTER (isfinite(emissions) AND emissions > hi), 0) AS lost_sum,
       100 * lost_sum / nullif(kept_sum + lost_sum, 0) AS lost_pct
FROM (
    SELECT *, (SELECT lo FROM bounds) AS lo, (SELECT hi FROM bounds) AS hi FROM {{present_facts}}
)
GROUP BY pollutant, vehicle_type
