SELECT * FROM {{unpivot_long}}
WHERE vehicle_type <> 'total' AND NOT isnan(emissions)
