-- The longest text of each kind of column. A country's name counts as a country_name.
SELECT *
FROM (VALUES ('name', 100), ('score', 100), ('city', 50), ('country_name', 45), ('region', 45),
             ('surface', 20), ('round', 20), ('level', 10), ('seed', 10), ('entry', 10), ('hand', 5)
     ) AS limits(kind, max_length)
