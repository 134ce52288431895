SELECT pollutant, year, sum FROM {{temporal_summary}}
