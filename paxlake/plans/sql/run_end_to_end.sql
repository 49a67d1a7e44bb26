SELECT * FROM loaded_country_stats
