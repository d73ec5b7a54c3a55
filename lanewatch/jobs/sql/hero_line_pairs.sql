-- The last value of each key that a hero record carries, and whether it fits its type.
-- uses: hero_lines, known_properties
SELECT seq, property, property_value, is_float IS NOT NULL AS is_known,
    CASE
        WHEN is_float IS NULL THEN true
        WHEN is_float THEN regexp_full_match(property_value, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
            AND coalesce(isfinite(TRY_CAST(property_value AS FLOAT)), false)
        ELSE regexp_full_match(property_value, '[+-]?[0-9]+')
            AND TRY_CAST(property_value AS INTEGER) IS NOT NULL
    END AS fits
FROM (
    SELECT seq, tokens[place] AS property, arg_max(tokens[place + 1], place) AS property_value
    FROM (SELECT *, unnest(range(4, len(tokens), 2)) AS place FROM hero_lines)
    WHERE action = 'initialize' OR place = 4
    GROUP BY ALL
) LEFT JOIN known_properties USING (property)
