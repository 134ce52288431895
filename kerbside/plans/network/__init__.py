"""Road network emissions in untrimmed tonnes by link, district, vehicle class and year."""
