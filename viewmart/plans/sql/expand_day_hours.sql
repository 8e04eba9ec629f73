SELECT year, month, day, unnest(range(25))::INT AS hour FROM view_days
