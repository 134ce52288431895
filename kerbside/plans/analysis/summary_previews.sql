SELECT analysis, position, year, pollutant, vehicle_type, sum, mean, std, count, emissions
FROM (
    SELECT 'temporal' AS analysis, * FROM {{temporal_summary}}
    UNION ALL BY NAME
    SELECT 'vehicle' AS analysis, * FROM {{vehicle_summary}}
    UNION ALL BY NAME
    SELECT 'pollutant' AS analysis, * FROM {{pollutant_summary}}
    UNION ALL BY NAME
    SELECT 'top_contributors' AS analysis, * FROM {{top_contributors}}
)
WHERE position <= 5
