-- uses: bi_extract
SELECT tournament_country_name, count(*) FILTER (at_home) AS home_records,
       count(*) FILTER (NOT at_home) AS visitor_records,
       avg(won) FILTER (at_home) AS home_win_rate,
       avg(won) FILTER (NOT at_home) AS visitor_win_rate,
       home_win_rate / nullif(visitor_win_rate, 0) AS advantage
FROM (SELECT *, country_name = tournament_country_name AS at_home, (is_winner = 1)::INT AS won
      FROM bi_extract)
WHERE at_home IS NOT NULL
GROUP BY tournament_country_name
