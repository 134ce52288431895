SELECT vehicle_type,
       max(sum) FILTER (year = 2019) AS sum_2019,
       max(sum) FILTER (year = 2025) AS sum_2025,
       max(sum) FILTER (year = 2030) AS sum_2030
FROM {{vehicle_summary}}
GROUP BY vehicle_type
