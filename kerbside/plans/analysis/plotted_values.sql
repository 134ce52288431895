SELECT pollutant, emissions FROM {{clean_facts}}
