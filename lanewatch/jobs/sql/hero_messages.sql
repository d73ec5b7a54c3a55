-- The valid hero records.
-- uses: checked_hero_lines
SELECT seq, action, game, name, event_time, count(property)::INTEGER AS property_count
FROM checked_hero_lines LEFT JOIN hero_line_pairs USING (seq)
WHERE reason IS NULL
GROUP BY ALL
