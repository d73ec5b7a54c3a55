-- Connected deadly cells, by following every contact.
-- uses: hero_deaths
WITH RECURSIVE deadly AS MATERIALIZED (
    SELECT cell_x, cell_y, count(*) AS deaths
    FROM hero_deaths
    GROUP BY cell_x, cell_y
    QUALIFY deaths >= avg(count(*)) OVER ()
), reached AS (
    SELECT cell_x, cell_y, cell_x AS zone_x, cell_y AS zone_y FROM deadly
    UNION
    SELECT near.cell_x, near.cell_y, zone_x, zone_y
    FROM reached JOIN deadly AS near
        ON abs(near.cell_x::BIGINT - reached.cell_x) <= 1
        AND abs(near.cell_y::BIGINT - reached.cell_y) <= 1
)
SELECT *, count(*) OVER members AS zone_cells, (sum(deaths) OVER members)::BIGINT AS zone_deaths
FROM (
    SELECT * FROM deadly JOIN reached USING (cell_x, cell_y)
    QUALIFY row_number() OVER (PARTITION BY cell_x, cell_y ORDER BY zone_x, zone_y) = 1
)
WINDOW members AS (PARTITION BY zone_x, zone_y)
