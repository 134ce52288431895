WITH facts AS {{clean_facts}}
SELECT * FROM (VALUES
    (1, 'temporal_trends', (SELECT count(*) FROM (SELECT DISTINCT pollutant, year FROM facts))),
    (2, 'vehicle_emissions', (SELECT count(DISTINCT vehicle_type) FROM facts)),
    (3, 'pollutant_distribution', (SELECT count(*) FROM (SELECT DISTINCT pollutant FROM facts))),
    (4, 'emissions_heatmap', (SELECT count(DISTINCT vehicle_type) FROM facts)),
    (5, 'yearly_distribution', (
        SELECT 100 * count(*)
        FROM (SELECT year FROM facts GROUP BY year HAVING count(DISTINCT emissions) > 1))),
    (6, 'vehicle_contribution_pie', (SELECT count(DISTINCT vehicle_type) FROM facts)),
    (7, 'vehicle_trends', (SELECT count(*) FROM {{top_k_series}})),
    (8, 'yearly_pollutant_comparison', (SELECT count(DISTINCT year) FROM facts))
) AS charts (chart_no, chart_name, row_count)
