-- By brute force: a hull edge has every point to its left or on it, between its ends.
-- uses: team_points
WITH points AS (SELECT DISTINCT seq, x, y FROM team_points)
SELECT seq, a.x AS from_x, a.y AS from_y, b.x AS to_x, b.y AS to_y
FROM points AS a JOIN points AS b USING (seq) JOIN points AS p USING (seq)
WHERE (a.x, a.y) <> (b.x, b.y)
GROUP BY ALL
HAVING bool_and(
    CASE sign((b.x - a.x) * (p.y - a.y) - (b.y - a.y) * (p.x - a.x))
        WHEN 1 THEN true
        WHEN 0 THEN (p.x - a.x) * (p.x - b.x) + (p.y - a.y) * (p.y - b.y) <= 0
        ELSE false
    END
)
