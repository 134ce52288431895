SELECT pollutant, emissions_units, count(*) AS facts, count(DISTINCT toid) AS links,
       min(emissions) AS lowest, max(emissions) AS highest
FROM {{clean_facts}}
GROUP BY ALL
