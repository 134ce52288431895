SELECT pollutant, legend_position FROM {{pollutant_trend_series}}
