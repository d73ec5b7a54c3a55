-- What the live job publishes in all.
-- uses: attack_efficiency_backfill
SELECT * EXCLUDE (hp_gain_total) FROM attack_efficiency_backfill
