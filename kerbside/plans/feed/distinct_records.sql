SELECT DISTINCT ON (record_id) * FROM emission_records
