SELECT id, local_time, year(t)::INT AS year, month(t)::INT AS month, day(t)::INT AS day, hour FROM archived
