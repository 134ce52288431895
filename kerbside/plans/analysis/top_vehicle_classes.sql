SELECT *, CAST(row_number() OVER (ORDER BY total DESC, vehicle_type) AS INTEGER) AS position
FROM {{vehicle_totals}}
QUALIFY position <= 5
