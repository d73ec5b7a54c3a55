-- One overview row per game.
-- uses: hero_hits, hero_deaths, health_gains, team_levels_backfill
SELECT game, min(event_time) AS first_time, max(event_time) AS last_time,
    count(DISTINCT name) AS heroes, count(death_seq) AS deaths, count(hit_seq) AS hits,
    coalesce(sum(amount), 0) AS damage_total, coalesce(sum(hp_change), 0)::BIGINT AS health_gained,
    last(total_level ORDER BY event_time, seq) FILTER (team_number = 2) AS team2_level,
    last(total_level ORDER BY event_time, seq) FILTER (team_number = 3) AS team3_level
FROM (
    SELECT game, event_time, name FROM hero_snapshots
    UNION ALL BY NAME SELECT game, combat_time AS event_time, seq AS hit_seq, amount FROM hero_hits
    UNION ALL BY NAME SELECT game, seq AS death_seq FROM hero_deaths
    UNION ALL BY NAME SELECT game, hp_change FROM health_gains
    UNION ALL BY NAME SELECT * FROM team_levels_backfill
)
GROUP BY game
