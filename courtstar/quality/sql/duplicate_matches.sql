-- uses: raw_values
SELECT first_line_no, last_line_no, tourney_id, match_num, surplus_rows
FROM (SELECT * EXCLUDE (line_no), min(line_no) AS first_line_no, max(line_no) AS last_line_no,
             count(*) - 1 AS surplus_rows
      FROM raw_values GROUP BY ALL)
WHERE surplus_rows > 0
