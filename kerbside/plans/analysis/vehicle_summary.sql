SELECT vehicle_type, year,
       round(fsum(emissions), 2) AS sum,
       round(favg(emissions), 2) AS mean,
       count(*) AS count,
       CAST(row_number() OVER (ORDER BY vehicle_type, year) AS INTEGER) AS position
FROM {{clean_facts}}
GROUP BY vehicle_type, year
