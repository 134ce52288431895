WITH sums AS (
    SELECT * FROM {{link_year_tonnes}} WHERE pollutant IN ('co2', 'nox', 'pm10', 'pm25')
),
ranked AS (
    SELECT year, a.pollutant AS pollutant_a, b.pollutant AS pollutant_b,
           (rank() OVER by_a + count(*) OVER by_a) / 2 AS rank_a,
           (rank() OVER by_b + count(*) OVER by_b) / 2 AS rank_b
    FROM sums AS a JOIN sums AS b USING (toid, year)
    WHERE a.pollutant < b.pollutant
    WINDOW by_a AS (PARTITION BY year, a.pollutant, b.pollutant ORDER BY a.tonnes),
           by_b AS (PARTITION BY year, a.pollutant, b.pollutant ORDER BY b.tonnes)
)
SELECT year, pollutant_a, pollutant_b, count(*) AS links,
       CASE WHEN count(DISTINCT rank_a) > 1 AND count(DISTINCT rank_b) > 1
            THEN corr(rank_a, rank_b) END AS rank_correlation
FROM ranked
GROUP BY ALL
