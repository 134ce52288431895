SELECT header_text, vehicle_type, year_text, year, count(*) AS cells
FROM {{measure_cells}}
GROUP BY ALL
