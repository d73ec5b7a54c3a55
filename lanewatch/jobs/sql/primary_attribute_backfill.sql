-- Attribute records across games: from each record, find the next snapshot that beats it.
-- uses: hero_snapshots
WITH RECURSIVE numbered AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY name ORDER BY event_time, seq) AS place
    FROM hero_snapshots
), records AS (
    SELECT DISTINCT name, 0::BIGINT AS place, 0::FLOAT AS record_value FROM numbered
    UNION ALL
    SELECT name, min(later.place),
        arg_min(
            if(strength > record_value, strength, if(agility > record_value, agility, intellect)),
            later.place
        )
    FROM records JOIN numbered AS later USING (name)
    WHERE later.place > records.place AND greatest(strength, agility, intellect) > record_value
    GROUP BY name
)
SELECT seq, name, game,
    CASE record_value
        WHEN strength THEN 'strength'
        WHEN agility THEN 'agility'
        ELSE 'intellect'
    END AS attribute,
    record_value, event_time
FROM records JOIN numbered USING (name, place)
