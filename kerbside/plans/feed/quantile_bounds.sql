SELECT count(*) AS n,
       max(emissions) FILTER (place = (size + 99) // 100) AS lo,
       max(emissions) FILTER (place = (99 * size + 99) // 100) AS hi
FROM (
    SELECT emissions, row_number() OVER (ORDER BY emissions) AS place, count(*) OVER () AS size
    FROM {{distinct_records}}
    WHERE NOT isnan(emissions)
)
