-- Each hero's best ten seconds, by trying every hit time.
-- uses: hero_hits
WITH hits AS (SELECT * FROM hero_hits WHERE amount IS NOT NULL)
SELECT game, attacker_key, burst_end, sum(amount) AS burst_total, count(*) AS burst_hits
FROM (SELECT DISTINCT game, attacker_key, combat_time AS burst_end FROM hits)
    JOIN hits USING (game, attacker_key)
WHERE combat_time > burst_end - INTERVAL 10 SECOND AND combat_time <= burst_end
GROUP BY game, attacker_key, burst_end
QUALIFY row_number() OVER (PARTITION BY game, attacker_key ORDER BY burst_total DESC, burst_end) = 1
