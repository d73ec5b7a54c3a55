-- What the live job publishes in all.
-- uses: health_gains
SELECT * FROM health_gains
