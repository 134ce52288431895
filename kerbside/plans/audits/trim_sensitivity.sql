-- tail is the share trimmed at each end, in ten-thousandths.
WITH placed AS (
    SELECT pollutant, emissions, unnest([1, 10, 100, 500]) AS tail,
           row_number() OVER (ORDER BY emissions) AS place, count(*) OVER () AS n
    FROM {{present_facts}}
),
bounds AS (
    SELECT tail,
           max(emissions) FILTER (place = (tail * n + 9999) // 10000) AS lo,
           max(emissions) FILTER (place = ((10000 - tail) * n + 9999) // 10000) AS hi
    FROM placed
    GROUP BY tail
)
SELECT pollutant, count(*) AS facts, tail / 10000 AS lower, (10000 - tail) / 10000 AS upper, lo, hi,
       count(*) FILTER (emissions BETWEEN lo AND hi) AS kept,
       coalesce(fsum(emissions) FILTER (isfinite(emissions) AND emissions BETWEEN lo AND hi), 0)
           AS kept_sum
FROM placed JOIN bounds USING (tail)
GROUP BY pollutant, tail, lo, hi
