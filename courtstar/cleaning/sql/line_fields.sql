-- Each delivered record once, with its unquoted fields if it is well-formed.
SELECT line_id, file_name,
       CASE WHEN regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),){49}') THEN [
           nullif(if(field[1] = '"', replace(field[2:-2], '""', '"'), field), '')
           FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
       ] END AS fields
FROM (SELECT DISTINCT * FROM raw_match_lines)
WHERE line_text <> '' AND NOT starts_with(line_text, 'tourney_id,')
