WITH bounds AS {{inventory_bounds}}, present AS {{present_facts}}
SELECT (SELECT count(*) FROM link_inventory) AS wide_rows,
       (SELECT count(*) FROM {{unpivot_long}} WHERE vehicle_type <> 'total') AS loaded,
       (SELECT count(*) FROM {{unpivot_long}}
        WHERE vehicle_type <> 'total' AND (emissions IS NULL OR isnan(emissions))) AS missing,
       (SELECT count(*) FROM present WHERE emissions < lo) AS below,
       (SELECT count(*) FROM present WHERE emissions > hi) AS above,
       (SELECT count(*) FROM present WHERE emissions BETWEEN lo AND hi) AS cleaned,
       lo, hi
FROM bounds
