SELECT row_number() OVER (ORDER BY date) AS date_tk, date, day(date)::INT AS day,
       month(date)::INT AS month, quarter(date)::INT AS quarter, year(date)::INT AS year
FROM (SELECT start_date AS date FROM db_tournament UNION SELECT tourney_date FROM processed_matches)
WHERE date IS NOT NULL
