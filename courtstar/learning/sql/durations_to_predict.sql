-- The matches that get an estimated duration.
-- uses: dated_matches
SELECT line_no, if(minutes BETWEEN 1 AND 400, 'test', 'fill') AS kind, minutes
FROM dated_matches
WHERE date IS NOT NULL AND w_svpt BETWEEN 1 AND 1000 AND l_svpt BETWEEN 1 AND 1000
  AND (kind = 'fill' OR year(date) >= 2020)
