SELECT DISTINCT domain, country_name FROM archived_views JOIN countries USING (domain)
