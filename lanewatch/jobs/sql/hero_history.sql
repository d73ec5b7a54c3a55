-- Snapshots with hero key, world position and the values of the snapshot before.
-- Unicode's upper case of ß is SS, which DuckDB's upper() doesn't give by itself.
-- uses: hero_snapshots
SELECT *,
    concat('DOTA_HERO_', upper(
        array_to_string(string_split(replace(name, 'ß', 'ss'), '_')[4:], '')
    )) AS hero_key,
    (cell_x::FLOAT * 128::FLOAT + vec_x)::DOUBLE AS x,
    (cell_y::FLOAT * (-128)::FLOAT - vec_y + 32768::FLOAT)::DOUBLE AS y,
    lag(health) OVER hero AS health_before,
    lag(level) OVER hero AS level_before,
    lag(life_state) OVER hero AS life_state_before,
    lead(event_time) OVER hero AS next_time
FROM hero_snapshots
WINDOW hero AS (PARTITION BY game, name ORDER BY event_time, seq)
