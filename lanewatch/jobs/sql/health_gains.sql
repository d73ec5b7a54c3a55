-- Every rise in health.
-- uses: hero_history
SELECT seq, game, name, hero_key, health::BIGINT - coalesce(health_before, -1) AS hp_change, event_time
FROM hero_history
WHERE hp_change > 0
