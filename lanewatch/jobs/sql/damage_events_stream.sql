-- All damage events.
-- uses: combat_events
SELECT * FROM combat_events WHERE combat_type = 'damage'
