-- What the live job publishes in all.
-- uses: primary_attribute_by_game
SELECT * FROM primary_attribute_by_game
