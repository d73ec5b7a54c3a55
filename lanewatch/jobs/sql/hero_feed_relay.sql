-- The hero feed as it is.
SELECT seq, payload FROM hero_feed
