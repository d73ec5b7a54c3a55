-- What the live job publishes in all.
-- uses: territory_area
SELECT * FROM territory_area
