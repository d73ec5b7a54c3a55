-- Each hit in each of its five sliding windows.
-- uses: hero_hits
SELECT hero_hits.*, date_trunc('minute', combat_time) - to_minutes(back) AS window_start
FROM hero_hits, range(5) AS offsets(back)
