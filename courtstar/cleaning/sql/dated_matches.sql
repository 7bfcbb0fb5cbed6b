-- The raw matches with their date, which is null unless it is a real eight-digit one.
-- uses: raw_values
SELECT *,
       CASE WHEN tourney_date BETWEEN 10000101 AND 99991231
            THEN try_strptime(tourney_date::VARCHAR, '%Y%m%d')::DATE END AS date
FROM raw_values
