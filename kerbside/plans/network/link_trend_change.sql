SELECT toid, pollutant,
       max(tonnes) FILTER (year = 2019) AS tonnes_2019,
       max(tonnes) FILTER (year = 2025) AS tonnes_2025,
       max(tonnes) FILTER (year = 2030) AS tonnes_2030,
       round(100 * (tonnes_2030 - tonnes_2019) / nullif(tonnes_2019, 0), 2) AS change_pct,
       CASE WHEN change_pct > 0 THEN 'rising' WHEN change_pct < 0 THEN 'falling'
            WHEN change_pct = 0 THEN 'flat' ELSE 'unknown' END AS trend
FROM {{link_year_tonnes}}
GROUP BY toid, pollutant
