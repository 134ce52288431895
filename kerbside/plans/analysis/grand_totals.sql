WITH sums AS (
    SELECT unnest(['temporal', 'pollutant']) AS analysis, sum FROM {{temporal_summary}}
    UNION ALL
    SELECT 'vehicle', sum FROM {{vehicle_summary}}
)
SELECT analysis, count(sum) AS group_count,
       CAST(coalesce(sum(CAST(sum AS DECIMAL(38, 2))), 0) AS DOUBLE) AS total
FROM (VALUES ('temporal'), ('vehicle'), ('pollutant')) AS analyses (analysis)
LEFT JOIN sums USING (analysis)
GROUP BY analysis
