-- Pick and win rates per name.
-- uses: hero_picks
SELECT name, count(*) AS games, count(*) / (SELECT count(DISTINCT game) FROM hero_picks) AS pick_rate,
    count(won) AS decided, count(*) FILTER (won) AS wins, wins / nullif(decided, 0) AS win_rate
FROM hero_picks
GROUP BY name
