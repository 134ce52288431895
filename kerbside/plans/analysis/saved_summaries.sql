SELECT unnest(['csv', 'parquet']) AS file_format,
       analysis, year, pollutant, vehicle_type, sum, mean, std, count, emissions
FROM (
    SELECT unnest(['temporal', 'pollutant']) AS analysis, * FROM {{temporal_summary}}
    UNION ALL BY NAME
    SELECT 'vehicle' AS analysis, * FROM {{vehicle_summary}}
    UNION ALL BY NAME
    SELECT 'top_contributors' AS analysis, * FROM {{top_contributors}}
)
