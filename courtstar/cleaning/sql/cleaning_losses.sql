-- uses: cleaning_rejects
SELECT *, row_count / sum(row_count) OVER (PARTITION BY season) AS share
FROM (SELECT year(date)::INT AS season, coalesce(reason, 'kept') AS outcome, count(*) AS row_count
      FROM dated_matches LEFT JOIN cleaning_rejects USING (line_no)
      GROUP BY ALL)
