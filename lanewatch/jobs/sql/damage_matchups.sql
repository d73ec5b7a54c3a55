-- Hero-on-hero damage by pair, with totals.
-- uses: hero_hits
SELECT coalesce(attacker_key, 'ALL') AS attacker_key, coalesce(target_key, 'ALL') AS target_key,
    count(*) AS hits, count(DISTINCT game) AS games,
    sum(amount) AS damage_total, avg(amount) AS damage_avg, max(amount) AS damage_max
FROM hero_hits
WHERE on_other_hero
GROUP BY CUBE (attacker_key, target_key)
HAVING count(*) > 0
