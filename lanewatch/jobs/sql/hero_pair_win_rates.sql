-- Win rates beside and against each other name.
-- uses: hero_pick_win_rates
SELECT pairs.*, pairs.win_rate / nullif(own.win_rate, 0) AS lift
FROM (
    SELECT hero.name, other.name AS other_name,
        if(hero.team_number = other.team_number, 'ally', 'enemy') AS relation,
        count(*) AS games, count(*) FILTER (hero.won) AS wins, avg(hero.won::INTEGER) AS win_rate
    FROM hero_picks AS hero JOIN hero_picks AS other USING (game)
    WHERE hero.won IS NOT NULL AND hero.name <> other.name
    GROUP BY ALL
) AS pairs JOIN hero_pick_win_rates AS own USING (name)
