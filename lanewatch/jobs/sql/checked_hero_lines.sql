-- Every hero record with the reason why it is invalid, if it is.
-- uses: hero_line_pairs
SELECT *,
    CASE
        WHEN payload IS NULL THEN 'null_payload'
        WHEN len(tokens) < if(action = 'initialize', 3, 5) THEN 'too_short'
        WHEN game IS NULL THEN 'bad_game'
        WHEN seq IN (SELECT seq FROM hero_line_pairs WHERE NOT fits) THEN 'bad_number'
    END AS reason
FROM hero_lines
