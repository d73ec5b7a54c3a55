-- Leads from each name's latest snapshot before the end of each minute.
-- uses: settled_snapshots
WITH wanted AS (
    SELECT *
    FROM (SELECT DISTINCT game, date_trunc('minute', event_time) AS minute_start FROM hero_snapshots)
        JOIN (SELECT DISTINCT game, name FROM hero_snapshots) USING (game)
), signed AS (
    SELECT *, (CASE team_number WHEN 2 THEN 1 WHEN 3 THEN -1 ELSE 0 END)::BIGINT AS side
    FROM settled_snapshots
)
SELECT wanted.game, minute_start, sum(side * level)::BIGINT AS level_lead,
    sum(side * xp)::BIGINT AS xp_lead, sum(if(life_state = 0, side, 0))::BIGINT AS alive_lead
FROM wanted ASOF JOIN signed
    ON wanted.game = signed.game AND wanted.name = signed.name
    AND minute_start + INTERVAL 1 MINUTE > event_time
GROUP BY ALL
