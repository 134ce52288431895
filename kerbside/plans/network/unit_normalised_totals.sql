WITH lowered AS (
    SELECT translate(pollutant, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ₀₁₂₃₄₅₆₇₈₉',
                                'abcdefghijklmnopqrstuvwxyz0123456789') AS spelling,
           translate(trim(emissions_units, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                                                 'abcdefghijklmnopqrstuvwxyz') AS emissions_units,
           year, emissions
    FROM {{present_facts}}
    WHERE isfinite(emissions) AND emissions >= 0
)
SELECT nullif(regexp_replace(spelling, '[^a-z0-9]', '', 'g'), '') AS pollutant, year,
       fsum(emissions * factor) AS tonnes,
       count(factor) AS converted,
       count(*) - count(factor) AS unconverted
FROM lowered LEFT JOIN unit_factors USING (emissions_units)
GROUP BY ALL
