SELECT *, printf('%.1f%%', share_pct + 0) AS share_label
FROM (
    SELECT *, round(100 * total / nullif(sum(total) OVER (), 0), 1) AS share_pct
    FROM {{vehicle_totals}}
)
