SELECT *,
       printf('%.0f', round_even(co2, 0) + 0) AS co2_label,
       printf('%.0f', round_even(nox, 0) + 0) AS nox_label,
       printf('%.0f', round_even(pm10, 0) + 0) AS pm10_label,
       printf('%.0f', round_even(pm25, 0) + 0) AS pm25_label
FROM (
    SELECT vehicle_type,
           max(emissions) FILTER (pollutant = 'co2') AS co2,
           max(emissions) FILTER (pollutant = 'nox') AS nox,
           max(emissions) FILTER (pollutant = 'pm10') AS pm10,
           max(emissions) FILTER (pollutant = 'pm25') AS pm25
    FROM {{top_contributors}}
    GROUP BY vehicle_type
)
