SELECT domain, country_name, false AS is_new FROM stored_countries
UNION ALL
SELECT *, true
FROM (SELECT domain, country_name FROM archived JOIN countries USING (domain)
      EXCEPT SELECT domain, country_name FROM stored_countries)
