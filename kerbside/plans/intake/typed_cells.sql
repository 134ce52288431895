SELECT cell_id, toid, pollutant, emissions_units, year, vehicle_type,
       CASE WHEN regexp_full_match(
                text, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|-?Infinity')
            THEN TRY_CAST(text AS DOUBLE) END AS emissions,
       emissions IS NULL AND coalesce(text, '') <> '' AS bad_value
FROM (SELECT *, trim(cell_text, ' ') AS text FROM {{measure_cells}})
