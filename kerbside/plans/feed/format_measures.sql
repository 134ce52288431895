-- Going through text rounds the shortest decimal form and not the binary value.
SELECT record_id, emissions,
       CAST(CAST(exact AS VARCHAR) AS DOUBLE) AS rounded,
       format('{:,.2f}', rounded) AS total_label,
       printf('%.0f', round_even(rounded, 0) + 0) AS cell_label
FROM (
    SELECT *, round(TRY_CAST(CAST(emissions AS VARCHAR) AS DECIMAL(38, 22)), 2) AS exact
    FROM {{distinct_records}}
)
