-- How each hero key occurs in the two feeds.
-- Unicode's upper case of ß is SS, which DuckDB's upper() doesn't give by itself.
-- uses: hero_messages, hero_hits
WITH mentions AS (
    SELECT concat('DOTA_HERO_', upper(
        array_to_string(string_split(replace(name, 'ß', 'ss'), '_')[4:], '')
    )) AS hero_key,
        game, name, true AS is_message
    FROM hero_messages
    UNION ALL
    SELECT attacker_key, game, attacker, false FROM hero_hits
)
SELECT hero_key,
    count(DISTINCT name) FILTER (is_message) AS entity_names,
    count(DISTINCT name) FILTER (NOT is_message) AS combat_names,
    count(*) FILTER (is_message) AS messages,
    count(*) FILTER (NOT is_message) AS hits,
    count(DISTINCT game) FILTER (NOT is_message AND has_message) AS games_in_both,
    count(*) FILTER (NOT has_message) AS orphan_hits
FROM (SELECT *, bool_or(is_message) OVER (PARTITION BY hero_key, game) AS has_message FROM mentions)
GROUP BY hero_key
