-- Positions ranked by bearing.
-- uses: team_points
SELECT seq, (row_number() OVER (PARTITION BY seq ORDER BY bearing, x, y))::INTEGER AS place,
    game, team_number, x, y, bearing
FROM (
    SELECT *,
        CASE
            WHEN x = 0 AND y = 0 THEN 'NaN'::DOUBLE
            WHEN x = 0 THEN 90 * sign(y)
            ELSE degrees(atan(y / x)) + if(x < 0, 180, 0)
        END AS bearing
    FROM team_points
)
