SELECT id, page_host, domain, country_name FROM archived LEFT JOIN countries USING (domain)
