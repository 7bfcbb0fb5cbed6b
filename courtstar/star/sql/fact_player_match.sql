-- uses: numbered_appearances
SELECT * EXCLUDE (line_no) FROM numbered_appearances
