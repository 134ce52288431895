SELECT *,
       rank() OVER (PARTITION BY pollutant ORDER BY tonnes DESC) AS link_rank,
       row_number() OVER (PARTITION BY pollutant ORDER BY tonnes DESC, toid) AS position
FROM (SELECT pollutant, toid, round(fsum(tonnes), 2) AS tonnes FROM {{cell_tonnes}} GROUP BY ALL)
