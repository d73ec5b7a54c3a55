-- What the live job announces in all.
-- uses: primary_attribute_backfill
SELECT seq, name, attribute, record_value FROM primary_attribute_backfill
