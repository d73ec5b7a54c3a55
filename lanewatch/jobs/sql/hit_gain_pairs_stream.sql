-- What the live job publishes in all.
-- uses: hit_gain_pairs
SELECT * FROM hit_gain_pairs
