WITH bounds AS {{inventory_bounds}}
SELECT * FROM {{present_facts}}
WHERE emissions BETWEEN (SELECT lo FROM bounds) AND (SELECT hi FROM bounds)
