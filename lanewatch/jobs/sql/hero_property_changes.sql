-- One row per valid hero record and key.
-- uses: hero_messages
SELECT seq, property, property_value, is_known, game, name, event_time
FROM hero_messages JOIN hero_line_pairs USING (seq)
