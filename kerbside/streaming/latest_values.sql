SELECT toid, pollutant, vehicle_type, year, record_id, emissions_units, emissions, reported_at,
       count(*) OVER same_key AS versions
FROM {{keyed_records}}
WINDOW same_key AS (PARTITION BY toid, pollutant, vehicle_type, year)
QUALIFY row_number() OVER (same_key ORDER BY reported_at DESC NULLS LAST, record_id DESC) = 1
    AND emissions IS NOT NULL
