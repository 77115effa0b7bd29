SELECT DISTINCT position, name FROM trip_categories
