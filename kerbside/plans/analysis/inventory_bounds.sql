SELECT max(emissions) FILTER (place = (n + 99) // 100) AS lo,
       max(emissions) FILTER (place = (99 * n + 99) // 100) AS hi
FROM (
    SELECT emissions, row_number() OVER (ORDER BY emissions) AS place, count(*) OVER () AS n
    FROM {{present_facts}}
)
