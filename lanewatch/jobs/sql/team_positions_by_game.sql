-- Every member's latest position, per team of a game, while there are exactly five.
-- uses: hero_history
WITH members AS (
    SELECT game, team_number, name
    FROM hero_history
    GROUP BY game, team_number, name
    QUALIFY row_number() OVER (PARTITION BY game, team_number ORDER BY min((event_time, seq))) <= 6
), seen AS (
    SELECT *, row_number() OVER (PARTITION BY game, team_number ORDER BY event_time, seq) AS place
    FROM hero_history
), wanted AS (
    SELECT seq, game, team_number, event_time, place, members.name
    FROM seen JOIN members USING (game, team_number)
)
SELECT seq, game, team_number, event_time,
    points[1].x AS x1, points[1].y AS y1,
    points[2].x AS x2, points[2].y AS y2,
    points[3].x AS x3, points[3].y AS y3,
    points[4].x AS x4, points[4].y AS y4,
    points[5].x AS x5, points[5].y AS y5
FROM (
    SELECT wanted.* EXCLUDE (place, name), list({'x': x, 'y': y} ORDER BY seen.name) AS points
    FROM wanted ASOF JOIN seen
        ON wanted.game = seen.game AND wanted.team_number = seen.team_number
        AND wanted.name = seen.name AND wanted.place >= seen.place
    GROUP BY ALL
)
WHERE len(points) = 5
