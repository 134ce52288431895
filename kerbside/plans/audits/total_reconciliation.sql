SELECT toid, pollutant, emissions_units, year,
       max(emissions) FILTER (vehicle_type = 'total') AS stated_total,
       sum(emissions) FILTER (vehicle_type <> 'total') AS class_sum,
       stated_total - class_sum AS gap
FROM {{inventory_cells}}
GROUP BY source_row, toid, pollutant, emissions_units, year
HAVING count(*) FILTER (isfinite(emissions)) = count(*) AND abs(gap) > 0.001 * abs(stated_total)
