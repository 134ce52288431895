SELECT toid, pollutant, CAST(count(*) AS INTEGER) AS points,
       exp(regr_slope(ln(tonnes), year)) AS annual_factor,
       exp(avg(ln(tonnes)) + regr_slope(ln(tonnes), year) * (2035 - avg(year))) AS tonnes_2035
FROM {{link_year_tonnes}}
WHERE tonnes > 0
GROUP BY toid, pollutant
HAVING points > 1
