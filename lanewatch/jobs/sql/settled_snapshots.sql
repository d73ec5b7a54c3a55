-- Each hero's last snapshot of every instant.
-- uses: hero_history
SELECT * FROM hero_history WHERE next_time IS DISTINCT FROM event_time
