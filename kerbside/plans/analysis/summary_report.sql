WITH previews (section, line_no, text) AS (
    SELECT 'TEMPORAL', position,
           concat(year, '|', pollutant, printf('|%.2f|%.2f|', sum + 0, mean + 0),
                  printf('%.2f', std))
    FROM {{temporal_summary}}
    UNION ALL
    SELECT 'VEHICLE', position,
           concat(vehicle_type, '|', year, printf('|%.2f|%.2f|', sum + 0, mean + 0), count)
    FROM {{vehicle_summary}}
    UNION ALL
    SELECT 'POLLUTANT', position,
           concat(pollutant, '|', year, printf('|%.2f|%.2f|', sum + 0, mean + 0),
                  printf('%.2f', std))
    FROM {{pollutant_summary}}
    UNION ALL
    SELECT 'TOP_CONTRIBUTORS', position,
           concat(vehicle_type, '|', pollutant, printf('|%.2f', emissions + 0))
    FROM {{top_contributors}}
)
SELECT * FROM previews WHERE line_no <= 5
UNION ALL
SELECT section, 0, section || ' ANALYSIS'
FROM (VALUES ('TEMPORAL'), ('VEHICLE'), ('POLLUTANT'), ('TOP_CONTRIBUTORS')) AS titles (section)
UNION ALL
SELECT upper(analysis), 6, format('Total emissions: {:,.2f}', total) FROM {{grand_totals}}
