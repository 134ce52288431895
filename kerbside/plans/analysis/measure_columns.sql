SELECT COLUMNS('^road_') FROM link_inventory
