-- Connected hits, by following every link.
-- uses: hero_hits
WITH RECURSIVE hits AS (SELECT * FROM hero_hits WHERE on_other_hero), links AS MATERIALIZED (
    SELECT a.seq, b.seq AS other
    FROM hits AS a JOIN hits AS b USING (game)
    WHERE abs(epoch_us(a.combat_time) - epoch_us(b.combat_time)) <= 10000000
        AND list_has_any([a.attacker_key, a.target_key], [b.attacker_key, b.target_key])
), reached AS (
    SELECT seq, seq AS origin FROM links GROUP BY seq HAVING min(other) = seq
    UNION
    SELECT other, origin FROM reached JOIN links USING (seq) WHERE origin < other
)
SELECT skirmish_id, game, min(combat_time) AS first_time, max(combat_time) AS last_time,
    count(*) AS hits, len(list_distinct(list(attacker_key) || list(target_key))) AS heroes,
    sum(amount) AS damage_total
FROM hits JOIN (SELECT seq, min(origin) AS skirmish_id FROM reached GROUP BY seq) USING (seq)
GROUP BY ALL
