WITH latest AS (
    SELECT toid, pollutant, emissions_units, year, vehicle_type, emissions, record_id
    FROM {{keyed_records}}
    QUALIFY row_number() OVER (PARTITION BY toid, pollutant, vehicle_type, year
                               ORDER BY reported_at DESC NULLS LAST, record_id DESC) = 1
)
SELECT * FROM latest WHERE emissions IS NOT NULL
UNION ALL BY NAME
SELECT * FROM {{unpivot_long}} ANTI JOIN latest USING (toid, pollutant, vehicle_type, year)
WHERE vehicle_type <> 'total' AND emissions IS NOT NULL
