-- The sliding windows that the last hit closes.
-- uses: damage_windows_merge
SELECT * EXCLUDE (hits)
FROM damage_windows_merge
WHERE window_end + INTERVAL 2 MINUTE <= (SELECT max(combat_time) FROM hero_hits)
