-- The messages followed by over two minutes of silence.
-- uses: hero_messages
SELECT seq AS last_seq, game, name, event_time AS silent_since
FROM hero_messages
QUALIFY event_time + INTERVAL 2 MINUTE < coalesce(
    lead(event_time) OVER (PARTITION BY game, name ORDER BY event_time, seq), max(event_time) OVER ()
)
