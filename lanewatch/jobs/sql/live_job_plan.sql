-- What the sinks of the default plan hold.
-- uses: typed_hero_messages, hit_gain_pairs, hourly_damage_stream, kda_scoreboard_stream
WITH stints AS (
    SELECT * EXCLUDE (before),
        count(*) FILTER (event_time > before + INTERVAL 5 MINUTE) OVER hero AS stint
    FROM (
        SELECT *, lag(event_time) OVER (PARTITION BY game, name ORDER BY event_time, seq) AS before
        FROM typed_hero_messages
    )
    WINDOW hero AS (PARTITION BY game, name ORDER BY event_time, seq)
), snapshots AS (
    FROM (
        SELECT last_value(COLUMNS(* EXCLUDE (seq, game, name, event_time, stint)) IGNORE NULLS)
            OVER (PARTITION BY game, name, stint ORDER BY event_time, seq)
        FROM stints
    )
    WHERE COLUMNS(*) IS NOT NULL
), windows AS (
    SELECT sum(amount) AS damage_total
    FROM (
        SELECT *, time_bucket(INTERVAL 2 MINUTE, combat_time) - to_minutes(2 * back) AS window_start
        FROM hero_hits, range(5) AS offsets(back)
    )
    WHERE window_start + INTERVAL 15 MINUTE <= (SELECT max(combat_time) FROM hero_hits)
    GROUP BY window_start, game, attacker
), efficiencies AS (
    SELECT amount / sum(hp_change) AS efficiency
    FROM hit_gain_pairs
    WHERE combat_time <= gain_time + INTERVAL 1 MINUTE
    GROUP BY game, attacker_key, combat_time, amount
)
SELECT sink, records, coalesce(total, 0)::DOUBLE AS total
FROM (
    SELECT 'hero_attributes' AS sink, count(*) AS records, sum(health::DOUBLE) AS total
    FROM snapshots
    UNION ALL SELECT 'team_attributes', count(*), sum(strength) FROM snapshots WHERE team_number = 3
    UNION ALL SELECT 'player_snapshots', count(*), sum(health) FROM snapshots WHERE player_id = 7
    UNION ALL SELECT 'hero_positions', count(*), sum(cell_x::FLOAT * 128::FLOAT + vec_x)
    FROM snapshots
    UNION ALL SELECT 'damage_windows', count(*), sum(damage_total) FROM windows
    UNION ALL SELECT 'attack_efficiency', count(*), sum(efficiency) FROM efficiencies
    UNION ALL SELECT 'hourly_damage', count(*), sum(damage_total) FROM hourly_damage_stream
    UNION ALL SELECT 'kda_scoreboard', count(*), sum(kda) FROM kda_scoreboard_stream
)
