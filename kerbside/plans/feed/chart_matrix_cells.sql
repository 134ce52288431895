WITH kept AS {{trimmed_records}}, filled AS (
    SELECT 2 AS chart_no, vehicle_type AS row_label, CAST(year AS VARCHAR) AS column_label,
           round(fsum(emissions), 2) AS value
    FROM kept GROUP BY ALL
    UNION ALL
    SELECT 4, vehicle_type, pollutant, round(fsum(emissions), 2) FROM kept GROUP BY ALL
    UNION ALL
    SELECT 8, CAST(year AS VARCHAR), pollutant, round(favg(emissions), 2) FROM kept GROUP BY ALL
), row_axis AS (
    SELECT chart_no, row_label, row_number() OVER (
        PARTITION BY chart_no
        ORDER BY if(chart_no = 8, try_cast(row_label AS INTEGER), 0) NULLS FIRST,
                 row_label NULLS FIRST) AS number
    FROM (SELECT DISTINCT chart_no, row_label FROM filled)
), column_axis AS (
    SELECT chart_no, column_label, row_number() OVER (
        PARTITION BY chart_no
        ORDER BY if(chart_no = 2, try_cast(column_label AS INTEGER), 0) NULLS FIRST,
                 column_label NULLS FIRST) AS number
    FROM (SELECT DISTINCT chart_no, column_label FROM filled)
)
SELECT r.chart_no, CAST(r.number AS INTEGER) AS row_no, CAST(c.number AS INTEGER) AS column_no,
       r.row_label, c.column_label, f.value
FROM row_axis r
JOIN column_axis c ON c.chart_no = r.chart_no
LEFT JOIN filled f ON f.chart_no = r.chart_no
    AND f.row_label IS NOT DISTINCT FROM r.row_label
    AND f.column_label IS NOT DISTINCT FROM c.column_label
