SELECT CAST(reported_at AS DATE) AS report_day, pollutant,
       count(*) AS records,
       count(DISTINCT toid) AS links,
       count(*) FILTER (emissions IS NULL OR isnan(emissions)) AS missing,
       count(*) FILTER (received_at > reported_at + INTERVAL 24 HOURS) AS late
FROM {{distinct_records}}
WHERE reported_at IS NOT NULL
GROUP BY ALL
