SELECT *,
       array_to_string(string_split(header_text, '_')[2:-2], '_') AS vehicle_type,
       string_split(header_text, '_')[-1] AS year_text,
       CASE WHEN regexp_full_match(year_text, ' *[0-9]{1,9} *')
            THEN TRY_CAST(year_text AS INTEGER) END AS year
FROM sheet_cells
WHERE starts_with(header_text, 'Road_')
