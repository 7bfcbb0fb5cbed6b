WITH parts AS (
    SELECT doc_id, coalesce(text, '') AS body,
           nullif(regexp_replace(lower(regexp_replace(
               trim(source, ' '), '^\w+://([^/:?#]+).*', '\1')), '^www\.', ''), '') AS host,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(body, chr(10))
               IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
),
windows AS (
    SELECT doc_id, place, list(word) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS five
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM parts)
),
repeats AS (
    SELECT doc_id, count(DISTINCT covered) AS n_repeat_words
    FROM (SELECT doc_id, unnest(range(place, place + 5)) AS covered
          FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, five) > 1))
    GROUP BY doc_id
),
measured AS (
    SELECT doc_id, host, len(words) AS n_words,
           coalesce(list_sum([len(word) FOR word IN words]), 0)::BIGINT AS word_chars,
           len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           coalesce(n_repeat_words, 0) AS n_repeat_words, len(lines) AS n_lines,
           len(regexp_extract_all(body, '\p{Lu}{2,}')) AS n_capital_runs
    FROM parts LEFT JOIN repeats USING (doc_id)
),
judged AS (
    SELECT *, concat_ws(',',
        CASE WHEN n_words < 10 THEN 'too_short' END,
        CASE WHEN 100 * n_repeat_words > 20 * n_words THEN 'repetitive' END,
        CASE WHEN 100 * n_symbols > 25 * n_words THEN 'symbols' END,
        CASE WHEN 100 * n_capital_runs > 50 * n_words THEN 'capitals' END,
        CASE WHEN 100 * n_dup_lines > 50 * n_lines THEN 'dup_lines' END,
        CASE WHEN word_chars NOT BETWEEN 2 * n_words AND 15 * n_words THEN 'word_length' END
    ) AS failed_rules
    FROM measured
),
tallies AS (
    SELECT host, count(*) AS pages, count(*) FILTER (failed_rules <> '') AS failed
    FROM judged WHERE host IS NOT NULL GROUP BY host
),
moments AS (
    SELECT *, avg(failed / pages) OVER () AS mean, avg(1 / pages) OVER () AS sampling,
           coalesce(var_samp(failed / pages) OVER (), 0) AS variance
    FROM tallies
),
hosts AS (
    SELECT host, variance - mean * (1 - mean) * sampling AS spread,
           if(spread <= 0, 1000,
              least(greatest(mean * (1 - mean) * (1 - sampling) / spread - 1, 4), 1000)) AS strength,
           (failed + mean * strength) / (pages + strength) AS host_failure_rate,
           1 - host_failure_rate < 0.5 * (1 - mean) AS rejected
    FROM moments
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed,
       failed_rules = '' AND rejected IS NOT TRUE AS kept, failed_rules,
       host, host_failure_rate, rejected IS TRUE AS host_rejected
FROM judged LEFT JOIN hosts USING (host)
