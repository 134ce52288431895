WITH yearly AS {{vehicle_summary}}, leaders AS {{top_vehicle_classes}}
SELECT vehicle_type, year, sum, total, leaders.position
FROM yearly JOIN leaders USING (vehicle_type)
