-- The raw matches with NaN read as null.
SELECT CASE WHEN typeof(COLUMNS(*)) <> 'DOUBLE' OR COLUMNS(*)::VARCHAR NOT LIKE '%nan'
            THEN COLUMNS(*) END
FROM raw_matches
