SELECT vehicle_type, CAST(sum(CAST(sum AS DECIMAL(38, 2))) AS DOUBLE) AS total
FROM {{vehicle_summary}}
GROUP BY vehicle_type
