-- uses: country_spellings
SELECT row_number() OVER (ORDER BY name) AS country_tk, min(id) AS country_id, name,
       arg_min(population, id) AS population, arg_min(region, id) AS region
FROM country_spellings
GROUP BY name
